-- uses: wiki_pages, kept_metadata
SELECT
    *,
    seq > min(seq) OVER (PARTITION BY short_id) AS is_lost,
    (SELECT count(*) FROM kept_metadata WHERE imdb_id = short_id) AS short_matches,
    (SELECT count(*) FROM kept_metadata WHERE imdb_id = whole_id) AS whole_matches
FROM (
    SELECT
        regexp_extract(imdb_link, 'tt[0-9]{7,}') AS whole_id,
        imdb_id AS short_id,
        count(*) AS record_count,
        min(seq) AS seq,
        first(title ORDER BY seq) AS title
    FROM wiki_pages
    WHERE verdict = 'film' AND imdb_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY bool_or(whole_id <> short_id) OVER (PARTITION BY short_id)
