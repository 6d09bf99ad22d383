-- The minutes in every running-time cell.
-- uses: cells
SELECT
    seq,
    field,
    text,
    ('0' || parts.hours)::DOUBLE AS hours,
    ('0' || parts.extra)::DOUBLE AS extra_minutes,
    ('0' || parts.plain)::DOUBLE AS plain_minutes,
    if(plain_minutes <> 0, plain_minutes, 60 * hours + extra_minutes) AS running_time
FROM (
    SELECT *, regexp_extract(
        regexp_replace(text, '[\s\v\x85\pZ]', ' ', 'g'),
        '(\d+) *ho?u?r?s? *(\d*)|(\d+) *m',
        ['hours', 'extra', 'plain']
    ) AS parts
    FROM cells
    WHERE field IN ('Running time', 'Length')
)
