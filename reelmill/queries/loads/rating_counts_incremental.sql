-- uses: star_counts
SELECT *
FROM (
    SELECT movie_id, coalesce(sum(COLUMNS('^rating_.*')), 0)::BIGINT AS '\0'
    FROM star_counts
    GROUP BY movie_id
)
WHERE greatest(*COLUMNS('^rating_')) > 0
