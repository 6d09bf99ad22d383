SELECT
    movie_id,
    count(*) AS row_count,
    count(rating) AS rating_count,
    sum(rating) AS rating_sum,
    max(rated_epoch) AS last_epoch
FROM (SELECT * FROM ratings UNION ALL SELECT * EXCLUDE (batch_day) FROM rating_batches)
GROUP BY movie_id
