-- uses: matches
SELECT
    measure,
    CASE
        WHEN given IS NULL THEN 'missing'
        WHEN given <> 0 THEN 'kept'
        WHEN fallback IS NULL THEN 'nulled'
        WHEN fallback = 0 THEN 'still_zero'
        ELSE 'filled'
    END AS outcome,
    count(*) AS match_count
FROM (
    SELECT
        unnest(['runtime', 'budget', 'revenue']) AS measure,
        unnest([meta.runtime, meta.budget, meta.revenue]) AS given,
        unnest([wiki.running_time, wiki.budget, wiki.box_office]) AS fallback
    FROM matches
)
GROUP BY ALL
