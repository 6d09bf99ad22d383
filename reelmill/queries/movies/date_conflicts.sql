-- uses: matches
SELECT
    meta.row_no,
    meta.imdb_id,
    wiki.release_date AS release_date_wiki,
    meta.release_date AS release_date_kaggle,
    CASE
        WHEN release_date_wiki IS NULL THEN 'wiki_missing'
        WHEN release_date_wiki > '1996-01-01' AND release_date_kaggle < '1965-01-01' THEN 'conflict'
    END AS problem
FROM matches
WHERE problem IS NOT NULL
