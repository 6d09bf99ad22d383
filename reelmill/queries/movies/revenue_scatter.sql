-- uses: matches
WITH points AS (
    SELECT wiki.box_office AS x, coalesce(meta.revenue, 0) AS y FROM matches WHERE x < 1e9
),
extremes AS (
    SELECT min(least(x, y)) AS lowest, max(greatest(x, y)) AS highest FROM points
),
grid AS (
    SELECT [low + (high - low) * step / 20 FOR step IN range(20)] AS edges
    FROM (
        SELECT if(lowest = highest, 0.5, 0) AS pad, lowest - pad AS low, highest + pad AS high
        FROM extremes
    )
)
SELECT
    list_max([edge FOR edge IN edges IF edge <= x]) AS box_office_from,
    list_max([edge FOR edge IN edges IF edge <= y]) AS revenue_from,
    count(*) AS match_count
FROM (SELECT *, (SELECT edges FROM grid) AS edges FROM points)
GROUP BY ALL
