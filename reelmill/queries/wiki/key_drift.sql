-- uses: delivered_records
SELECT
    field,
    count(*) FILTER (NOT is_new) AS old_count,
    count(*) FILTER (is_new) AS new_count,
    old_count / (SELECT nullif(count(*), 0) FROM wiki_records) AS old_share,
    new_count / (SELECT nullif(count(*), 0) FROM delivered_records) AS new_share,
    CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'gone' ELSE 'both' END AS status
FROM (
    SELECT false AS is_new, unnest(json_keys(record_json)) AS field FROM wiki_records
    UNION ALL
    SELECT true, unnest(json_keys(record)) FROM delivered_records
)
GROUP BY field
