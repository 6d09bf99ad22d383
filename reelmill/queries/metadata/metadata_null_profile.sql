-- One row that does not count keeps every column in the profile of an empty table.
SELECT
    column_name,
    count(row_no) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(DISTINCT text) AS distinct_count,
    max(length(text))::INTEGER AS max_length,
    null_count / nullif(count(row_no), 0) AS null_share
FROM (SELECT * FROM movie_metadata UNION ALL BY NAME SELECT NULL::BIGINT AS row_no)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
GROUP BY column_name
