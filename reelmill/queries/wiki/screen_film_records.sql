-- uses: wiki_pages
SELECT seq, title, key_count, verdict FROM wiki_pages
