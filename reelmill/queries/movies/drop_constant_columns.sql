-- One row that does not count keeps every column in the result when nothing matches.
-- uses: first_pages
WITH matched AS (
    SELECT
        movie_metadata.* REPLACE (coalesce(video = 'True', false)::VARCHAR AS video),
        url,
        nullif((record_json -> 'Starring')::VARCHAR, 'null') AS Starring,
        nullif((record_json -> 'Language')::VARCHAR, 'null') AS Language
    FROM movie_metadata JOIN first_pages USING (imdb_id) JOIN wiki_records USING (seq)
    WHERE adult = 'False'
)
SELECT column_name, count(DISTINCT [text]) FILTER (row_no IS NOT NULL) = 1 AS is_constant
FROM (SELECT * FROM matched UNION ALL BY NAME SELECT NULL::BIGINT AS row_no)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
GROUP BY column_name
