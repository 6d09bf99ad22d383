WITH placed AS (
    SELECT row_number() OVER (ORDER BY seq) - 1 AS position, seq, record_json FROM wiki_records
)
SELECT 'first' AS section, * FROM placed WHERE position < 5
UNION ALL
SELECT 'middle', * FROM placed WHERE position BETWEEN 3600 AND 3604
UNION ALL
SELECT 'last', * FROM placed WHERE position >= (SELECT count(*) FROM placed) - 5
