-- Every money cell read at three stages: raw, with ranges collapsed, and also without citations.
-- These patterns cannot look ahead, so the white space just before a unit is first marked by \x01.
-- uses: cells
WITH staged AS (
    SELECT
        seq,
        field,
        text AS raw,
        regexp_replace(raw, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS collapsed,
        regexp_replace(collapsed, '\[\d+\][\s\v\x85\pZ]*', '', 'g') AS stripped
    FROM cells
    WHERE field IN ('Box office', 'Budget')
),
matched AS (
    SELECT
        *,
        regexp_replace(replace(text, chr(1), '?'), '[\s\v\x85\pZ]', ' ', 'g') AS spaced,
        regexp_extract(
            regexp_replace(spaced, ' ([mb]illion)', chr(1) || '\1', 'gi'),
            '\$ *(?:(\d+\.?\d*)[ \x01]*([mb])illi?on|(\d{1,3}(?:[,.]\d{3})+)(?:[^\x01]|$))',
            ['scaled', 'unit', 'grouped'],
            'i'
        ) AS amount
    FROM (
        SELECT
            seq,
            field,
            unnest(['raw', 'collapsed', 'stripped']) AS stage,
            unnest([raw, collapsed, stripped]) AS text
        FROM staged
    )
)
SELECT
    seq,
    field,
    stage,
    text,
    spaced,
    amount.scaled || amount.grouped <> '' AS is_recognised,
    try_cast(amount.scaled || replace(amount.grouped, ',', '') AS DOUBLE)
        * CASE lower(amount.unit) WHEN 'm' THEN 1e6 WHEN 'b' THEN 1e9 ELSE 1 END AS dollars
FROM matched
