-- uses: typed_exports
WITH last_rows AS (
    SELECT *
    FROM typed_exports
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_update, id ORDER BY row_no DESC) = 1
)
SELECT
    id AS kaggle_id,
    CASE
        WHEN NOT is_update THEN 'kept'
        WHEN bool_or(NOT is_update AND adult = 'False') OVER (PARTITION BY id) THEN 'updated'
        ELSE 'inserted'
    END AS origin,
    imdb_id, title, tagline, release_date, budget, revenue, popularity, vote_count
FROM last_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_update DESC) = 1 AND adult = 'False'
