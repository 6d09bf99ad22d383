-- uses: catalogue
SELECT
    kaggle_id,
    title,
    vote_average,
    count(rating) AS rating_count,
    avg(rating) AS mean_rating,
    median(rating) AS median_rating,
    stddev_samp(rating) AS stddev_rating
FROM catalogue LEFT JOIN ratings ON movie_id = kaggle_id
GROUP BY ALL
