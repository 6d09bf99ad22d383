-- uses: parsed_lines
SELECT
    * EXCLUDE (first_line),
    (sum(loaded) OVER (ORDER BY first_line) - loaded)::BIGINT AS rows_before,
    (sum(loaded) OVER (ORDER BY first_line))::BIGINT AS rows_after
FROM (
    SELECT
        file_name,
        min(line_id) AS first_line,
        count(*) AS line_count,
        count(*) FILTER (status = 'skipped') AS skipped,
        count(*) FILTER (status = 'rejected') AS rejected,
        count(*) FILTER (status = 'loaded') AS loaded
    FROM parsed_lines
    GROUP BY file_name
)
