SELECT
    unnest(['user_id', 'movie_id', 'rating', 'rated_epoch']) AS column_name,
    unnest([0, 1, 2, 3]) AS position,
    unnest(['bigint', 'bigint', 'double', 'bigint']) AS type_name,
    unnest(filled) AS non_null_count,
    total - unnest(filled) AS null_count
FROM (
    SELECT
        [count(user_id), count(movie_id), count(rating), count(rated_epoch)] AS filled,
        count(*) AS total
    FROM ratings
)
