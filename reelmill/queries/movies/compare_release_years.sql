-- uses: matches
SELECT
    year(wiki.release_date)::INTEGER AS wiki_year,
    year(meta.release_date)::INTEGER AS metadata_year,
    count(*) AS match_count,
    count(*) FILTER (wiki.release_date = meta.release_date) AS same_day_count
FROM matches
WHERE wiki.release_date IS NOT NULL AND meta.release_date IS NOT NULL
GROUP BY ALL
