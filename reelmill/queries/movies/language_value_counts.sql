-- uses: matches, cells
SELECT *, count(*) AS match_count
FROM (
    SELECT 'wiki' AS source, coalesce(kind = 'list', false) AS is_list, entries AS languages
    FROM matches LEFT JOIN cells ON cells.seq = wiki.seq AND field = 'Language'
    UNION ALL
    SELECT 'metadata', false, if(meta.original_language IS NULL, NULL, [meta.original_language])
    FROM matches
)
GROUP BY ALL
