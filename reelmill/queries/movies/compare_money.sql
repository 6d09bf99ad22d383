-- uses: matches
SELECT
    measure,
    floor(round(coalesce(wiki_dollars, 0)) / 1e7)::BIGINT AS wiki_bin,
    floor(round(coalesce(metadata_dollars, 0)) / 1e7)::BIGINT AS metadata_bin,
    count(*) AS match_count
FROM (
    SELECT 'budget', wiki.budget, meta.budget FROM matches
    UNION ALL
    SELECT 'revenue', wiki.box_office, meta.revenue FROM matches
    UNION ALL
    SELECT 'revenue_under_billion', wiki.box_office, meta.revenue FROM matches
    WHERE wiki.box_office < 1e9
) AS points(measure, wiki_dollars, metadata_dollars)
GROUP BY ALL
