-- uses: wiki_pages, cells
SELECT seq, url, title, entries
FROM wiki_pages JOIN cells USING (seq)
WHERE verdict = 'film' AND field = 'Arabic' AND kind <> 'null'
