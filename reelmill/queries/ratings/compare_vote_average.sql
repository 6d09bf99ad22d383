-- uses: catalogue
SELECT
    floor(2 * mean_rating)::BIGINT AS log_score,
    floor(vote_average)::BIGINT AS metadata_score,
    count(*) AS film_count
FROM catalogue
JOIN (
    SELECT movie_id, sum(rating) / count(*) AS mean_rating
    FROM ratings
    WHERE rating IS NOT NULL
    GROUP BY movie_id
) ON movie_id = kaggle_id
WHERE vote_average IS NOT NULL
GROUP BY ALL
