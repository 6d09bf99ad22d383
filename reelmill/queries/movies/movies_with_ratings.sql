-- uses: movie_rows, star_counts
SELECT movie_rows.* EXCLUDE (row_no, seq), coalesce(COLUMNS('^rating_.*'), 0) AS '\0'
FROM movie_rows LEFT JOIN star_counts ON movie_id = kaggle_id AND NOT is_delivery
