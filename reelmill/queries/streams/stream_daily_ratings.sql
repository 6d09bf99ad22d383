SELECT
    DATE '1970-01-01' + day_number::INTEGER AS rating_day,
    count(*) AS rating_count,
    avg(rating) AS mean_rating
FROM (
    SELECT DISTINCT user_id, movie_id, rating, rated_epoch, floor(rated_epoch / 86400) AS day_number
    FROM rating_batches
    WHERE COLUMNS(*) IS NOT NULL AND (batch_day - DATE '1970-01-01') - day_number BETWEEN 0 AND 7
)
GROUP BY day_number
