SELECT
    count(rating) AS rating_count,
    avg(rating) AS mean,
    stddev_samp(rating) AS stddev,
    min(rating) AS minimum,
    quantile_cont(rating, 0.25) AS q1,
    quantile_cont(rating, 0.5) AS median,
    quantile_cont(rating, 0.75) AS q3,
    max(rating) AS maximum
FROM ratings
