-- uses: typed_exports
WITH last_rows AS (
    SELECT is_update, id AS kaggle_id, max(row_no) AS row_no
    FROM typed_exports
    WHERE id IS NOT NULL
    GROUP BY is_update, id
),
texts AS (
    SELECT is_update, kaggle_id, column_name, text
    FROM (
        SELECT false AS is_update, * FROM movie_metadata
        UNION ALL
        SELECT true, * FROM metadata_updates
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (is_update, row_no, id))))
    JOIN last_rows USING (is_update, row_no)
)
SELECT kaggle_id, column_name, earlier.text AS old_text, later.text AS new_text
FROM texts AS earlier JOIN texts AS later USING (kaggle_id, column_name)
WHERE NOT earlier.is_update AND later.is_update AND earlier.text IS DISTINCT FROM later.text
