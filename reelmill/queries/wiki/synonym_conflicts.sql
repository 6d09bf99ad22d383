-- uses: cells, synonyms
SELECT
    target,
    winner,
    field AS loser,
    count(*) AS record_count,
    count(*) FILTER (entries IS NOT NULL AND entries IS DISTINCT FROM kept) AS lost_count
FROM (
    SELECT *, first_value(field) OVER contest AS winner, first_value(entries) OVER contest AS kept
    FROM cells JOIN synonyms USING (field)
    WINDOW contest AS (PARTITION BY seq, target ORDER BY precedence)
)
WHERE field <> winner
GROUP BY target, winner, field
