-- uses: wiki_pages, kept_metadata
SELECT
    imdb_id,
    CASE
        WHEN row_total IS NULL THEN 'wiki_only'
        WHEN page_total IS NULL THEN 'metadata_only'
        WHEN row_total > 1 THEN 'fan_out'
    END AS problem,
    coalesce(page_total, 0) AS wiki_count,
    coalesce(row_total, 0) AS metadata_count,
    coalesce(id_total, 0) AS kaggle_id_count
FROM (SELECT imdb_id, count(*) AS page_total FROM wiki_pages WHERE verdict = 'film' GROUP BY ALL)
FULL JOIN (
    SELECT imdb_id, count(*) AS row_total, count(DISTINCT id) AS id_total
    FROM kept_metadata
    GROUP BY ALL
) USING (imdb_id)
WHERE imdb_id IS NOT NULL AND problem IS NOT NULL
