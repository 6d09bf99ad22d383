-- uses: cells
SELECT
    seq,
    field,
    ends.low::DOUBLE * if(lower(ends.unit) = 'b', 1e9, 1e6) AS low_dollars,
    ends.high::DOUBLE * if(lower(ends.unit) = 'b', 1e9, 1e6) AS high_dollars,
    ends.high::DOUBLE / nullif(ends.low::DOUBLE, 0) AS ratio
FROM (
    SELECT seq, field, regexp_extract(
        regexp_replace(text, '[\s\v\x85\pZ]', ' ', 'g'),
        '\$ *(\d+\.?\d*) *[-—–] *\$?(\d+\.?\d*) *([mb])illi?on',
        ['low', 'high', 'unit'],
        'i'
    ) AS ends
    FROM cells
    WHERE field IN ('Box office', 'Budget')
)
WHERE ends.unit <> ''
