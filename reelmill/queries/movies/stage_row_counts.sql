-- uses: wiki_pages, first_pages, kept_metadata
WITH matched AS (SELECT imdb_id FROM kept_metadata JOIN first_pages USING (imdb_id))
SELECT 'wiki_raw' AS stage, count(*) AS row_count FROM wiki_records
UNION ALL SELECT 'wiki_screened', count(*) FROM wiki_pages WHERE verdict = 'film'
UNION ALL SELECT 'wiki_deduplicated', count(*) FROM first_pages
UNION ALL SELECT 'metadata_raw', count(*) FROM movie_metadata
UNION ALL SELECT 'metadata_kept', count(*) FROM kept_metadata
UNION ALL SELECT 'matched_rows', count(*) FROM matched
UNION ALL SELECT 'matched_films', count(DISTINCT imdb_id) FROM matched
