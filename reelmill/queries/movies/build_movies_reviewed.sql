-- uses: movie_rows, matches, money_values
SELECT movie_rows.* EXCLUDE (row_no, seq)
    REPLACE (if(meta.budget = 0, stripped.dollars, meta.budget) AS budget)
FROM movie_rows
JOIN matches ON meta.row_no = movie_rows.row_no
LEFT JOIN money_values AS stripped
    ON stripped.seq = movie_rows.seq AND field = 'Budget' AND stage = 'stripped'
WHERE (wiki.release_date > '1996-01-01' AND meta.release_date < '1965-01-01') IS NOT TRUE
