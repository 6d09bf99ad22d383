WITH extremes AS (
    SELECT
        min(rating) - if(min(rating) = max(rating), 0.5, 0) AS low,
        max(rating) + if(min(rating) = max(rating), 0.5, 0) AS high
    FROM ratings
    HAVING count(rating) > 0
),
bins AS (
    SELECT
        bin::INTEGER AS bin,
        low + (high - low) * (bin - 1) / 10 AS lower_edge,
        if(bin = 10, high, low + (high - low) * bin / 10) AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM extremes)
)
SELECT bins.*, count(rating) AS rating_count
FROM bins LEFT JOIN ratings ON rating >= lower_edge AND (rating < upper_edge OR bin = 10)
GROUP BY ALL
