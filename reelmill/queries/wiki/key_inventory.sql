-- uses: cells
SELECT
    field,
    count(*) AS record_count,
    count(*) FILTER (kind = 'string') AS string_count,
    count(*) FILTER (kind = 'list') AS list_count,
    count(*) FILTER (kind = 'number') AS number_count,
    count(*) FILTER (kind = 'null') AS null_count,
    min(seq) AS first_seq
FROM cells
GROUP BY field
