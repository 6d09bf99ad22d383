-- Each record's title id, url and title, and whether it is a film.
SELECT
    seq,
    nullif(regexp_extract(record_json ->> 'imdb_link', 'tt[0-9]{7}'), '') AS imdb_id,
    record_json ->> 'url' AS url,
    record_json ->> 'title' AS title,
    record_json ->> 'imdb_link' AS imdb_link,
    len(keys)::INTEGER AS key_count,
    CASE
        WHEN NOT list_has_any(keys, ['Director', 'Directed by']) THEN 'no_director'
        WHEN NOT list_contains(keys, 'imdb_link') THEN 'no_link'
        WHEN list_contains(keys, 'No. of episodes') THEN 'series'
        ELSE 'film'
    END AS verdict
FROM (SELECT *, json_keys(record_json) AS keys FROM wiki_records)
