-- uses: matches
SELECT
    meta.row_no,
    meta.imdb_id,
    wiki.title AS title_wiki,
    meta.title AS title_kaggle,
    CASE
        WHEN coalesce(title_kaggle, '') = '' THEN 'metadata_missing'
        WHEN title_wiki IS NULL THEN 'wiki_missing'
        WHEN title_wiki <> title_kaggle THEN 'different'
    END AS problem
FROM matches
WHERE problem IS NOT NULL
