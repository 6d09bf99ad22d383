-- Each film's earliest page.
-- uses: wiki_pages
SELECT seq, imdb_id, url, title, imdb_link
FROM wiki_pages
WHERE verdict = 'film'
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY seq) = 1
