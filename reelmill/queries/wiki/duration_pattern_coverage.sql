-- uses: merged_cells
SELECT shape, raw_text, count(*) AS value_count, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT
        CASE
            WHEN regexp_full_match(text, '\d*[\s\v\x85\pZ]*minutes', 'i') THEN 'minutes'
            WHEN regexp_matches(text, '^\d*[\s\v\x85\pZ]*m', 'i') THEN 'prefix'
            ELSE 'unmatched'
        END AS shape,
        if(shape = 'unmatched', text, NULL) AS raw_text
    FROM merged_cells
    WHERE field = 'Running time' AND text IS NOT NULL
)
GROUP BY shape, raw_text
