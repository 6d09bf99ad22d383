-- uses: matches
SELECT
    director,
    count(DISTINCT kaggle_id) AS film_count,
    count(rating) AS rating_count,
    avg(rating) AS mean_rating
FROM (
    SELECT DISTINCT trim(unnest(wiki.director), ' ') AS director, meta.id AS kaggle_id FROM matches
)
LEFT JOIN ratings ON movie_id = kaggle_id
WHERE director <> '' AND kaggle_id IS NOT NULL
GROUP BY director
