-- uses: typed_exports, kept_metadata, first_pages
SELECT
    movie_id,
    CASE
        WHEN movie_id IN (SELECT id FROM kept_metadata) THEN 'no_wiki_film'
        WHEN movie_id IN (SELECT id FROM typed_exports WHERE NOT is_update) THEN 'screened_out'
        ELSE 'no_metadata'
    END AS reason,
    row_count,
    user_count
FROM (
    SELECT movie_id, count(*) AS row_count, count(DISTINCT user_id) AS user_count
    FROM ratings
    WHERE movie_id IS NOT NULL
    GROUP BY movie_id
)
ANTI JOIN (SELECT id FROM kept_metadata JOIN first_pages USING (imdb_id)) ON id = movie_id
