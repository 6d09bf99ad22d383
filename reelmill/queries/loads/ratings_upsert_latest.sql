SELECT *
FROM (SELECT * FROM ratings UNION ALL SELECT * EXCLUDE (batch_day) FROM rating_batches)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC NULLS LAST, rating DESC
) = 1
