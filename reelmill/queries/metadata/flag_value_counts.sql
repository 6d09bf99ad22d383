SELECT
    column_name,
    raw_text,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_text)::INTEGER AS place
FROM (
    SELECT 'adult' AS column_name, adult AS raw_text FROM movie_metadata
    UNION ALL
    SELECT 'video', video FROM movie_metadata WHERE adult = 'False'
)
WHERE raw_text IS NOT NULL
GROUP BY column_name, raw_text
