-- Per film, for the log and for the deliveries apart, the ratings by known users at each half star.
SELECT
    is_delivery,
    movie_id,
    (sum(known) FILTER (rating = 0.5))::BIGINT AS rating_0_5,
    (sum(known) FILTER (rating = 1.0))::BIGINT AS rating_1_0,
    (sum(known) FILTER (rating = 1.5))::BIGINT AS rating_1_5,
    (sum(known) FILTER (rating = 2.0))::BIGINT AS rating_2_0,
    (sum(known) FILTER (rating = 2.5))::BIGINT AS rating_2_5,
    (sum(known) FILTER (rating = 3.0))::BIGINT AS rating_3_0,
    (sum(known) FILTER (rating = 3.5))::BIGINT AS rating_3_5,
    (sum(known) FILTER (rating = 4.0))::BIGINT AS rating_4_0,
    (sum(known) FILTER (rating = 4.5))::BIGINT AS rating_4_5,
    (sum(known) FILTER (rating = 5.0))::BIGINT AS rating_5_0
FROM (
    SELECT false AS is_delivery, movie_id, rating, (user_id IS NOT NULL)::INTEGER AS known
    FROM ratings
    UNION ALL
    SELECT true, movie_id, rating, (user_id IS NOT NULL)::INTEGER FROM rating_batches
)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY is_delivery, movie_id
