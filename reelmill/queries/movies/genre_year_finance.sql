-- uses: movie_rows
SELECT
    genre,
    year(release_date)::INTEGER AS release_year,
    count(*) AS film_count,
    count(*) FILTER (is_known) AS known_count,
    sum(budget) FILTER (is_known) AS budget_total,
    sum(revenue) FILTER (is_known) AS revenue_total,
    revenue_total / budget_total AS return_ratio
FROM (
    SELECT
        unnest(list_distinct(regexp_extract_all(genres, '''name'': ''([^'']+)''', 1))) AS genre,
        release_date,
        budget,
        revenue,
        budget > 0 AND revenue > 0 AS is_known
    FROM movie_rows
    WHERE row_no IN (SELECT min(row_no) FROM movie_rows GROUP BY imdb_id)
        AND release_date IS NOT NULL
)
GROUP BY genre, release_year
