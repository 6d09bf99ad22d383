-- uses: wiki_pages
SELECT
    seq,
    imdb_id,
    min(seq) OVER (PARTITION BY imdb_id) AS kept_seq,
    count(*) OVER (PARTITION BY imdb_id) AS group_size,
    seq = kept_seq AS is_kept
FROM wiki_pages
WHERE verdict = 'film'
