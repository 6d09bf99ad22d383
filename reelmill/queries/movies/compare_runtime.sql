-- uses: matches
SELECT
    floor(coalesce(wiki.running_time, 0) / 10)::BIGINT AS wiki_bin,
    floor(coalesce(meta.runtime, 0) / 10)::BIGINT AS metadata_bin,
    count(*) AS match_count
FROM matches
GROUP BY ALL
