-- uses: movie_rows
SELECT * EXCLUDE (row_no, seq) FROM movie_rows
