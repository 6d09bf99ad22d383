-- The first screened-in metadata row of each film id.
-- uses: kept_metadata
SELECT id AS kaggle_id, * EXCLUDE (id)
FROM kept_metadata
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
