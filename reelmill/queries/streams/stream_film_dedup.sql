-- uses: wiki_pages
SELECT seq, imdb_id, url, title, count(*) OVER (PARTITION BY imdb_id) AS record_count
FROM wiki_pages
WHERE verdict = 'film'
QUALIFY seq = min(seq) OVER (PARTITION BY imdb_id)
