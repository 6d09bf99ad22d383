-- uses: movie_rows
SELECT
    imdb_id,
    role,
    name,
    (row_number() OVER (PARTITION BY imdb_id, role ORDER BY min(place)))::INTEGER AS billing,
    dense_rank() OVER (ORDER BY name) AS person_id,
    count(DISTINCT imdb_id) OVER (PARTITION BY name) AS film_count
FROM (
    SELECT imdb_id, role, trim(unnest(names), ' ') AS name, generate_subscripts(names, 1) AS place
    FROM movie_rows UNPIVOT (
        names FOR role IN (
            producers, director, starring, cinematography, editors, writers, composers
        )
    )
)
WHERE name <> ''
GROUP BY imdb_id, role, name
