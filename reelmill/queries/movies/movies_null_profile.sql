-- uses: movie_rows
SELECT column_name, row_count - filled AS null_count, row_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_no, seq))) FROM movie_rows)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
