-- uses: catalogue
SELECT
    release_year,
    row_number() OVER (
        PARTITION BY release_year ORDER BY mean_rating DESC, rating_count DESC, kaggle_id
    )::INTEGER AS place,
    * EXCLUDE (release_year)
FROM (
    SELECT
        year(release_date)::INTEGER AS release_year,
        kaggle_id,
        title,
        count(rating) AS rating_count,
        sum(rating) / count(rating) AS mean_rating
    FROM catalogue JOIN ratings ON movie_id = kaggle_id
    WHERE release_date IS NOT NULL
    GROUP BY ALL
    HAVING rating_count >= 20
)
QUALIFY place <= 10
