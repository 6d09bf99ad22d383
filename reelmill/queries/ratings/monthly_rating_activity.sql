SELECT
    CASE WHEN rated_epoch BETWEEN -62135596800 AND 253402300799
        THEN date_trunc('month', make_timestamp(rated_epoch * 1000000))::DATE
    END AS rating_month,
    count(*) AS row_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT movie_id) AS movie_count,
    avg(rating) AS mean_rating
FROM ratings
GROUP BY ALL
