-- uses: money_values
WITH stages(stage, source, scaled, grouped) AS (VALUES
    ('strict', 'raw', '\$\d+\.?\d* *[mb]illion', '\$\d{1,3}(,\d{3})+'),
    ('refined', 'collapsed', '\$ *\d+\.?\d* *[mb]illi?on', '\$ *\d{1,3}([,.]\d{3})+([^\x01]|$)')
),
tested AS (
    SELECT
        stages.field,
        stages.stage,
        regexp_matches(spaced, scaled, 'i') AS is_scaled,
        regexp_matches(regexp_replace(spaced, ' [mb]illion', chr(1), 'gi'), grouped) AS is_grouped
    FROM (SELECT *, unnest(['Box office', 'Budget']) AS field FROM stages) AS stages
    LEFT JOIN money_values ON money_values.field = stages.field AND money_values.stage = source
)
SELECT
    field,
    stage,
    count(is_scaled) AS value_count,
    count(*) FILTER (is_scaled) AS scaled_count,
    count(*) FILTER (is_grouped) AS grouped_count,
    count(*) FILTER (NOT is_scaled AND NOT is_grouped) AS unmatched_count
FROM tested
GROUP BY field, stage
