SELECT movie_id, rating, count(user_id) AS rating_count
FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
