-- Each month name with its white space is first replaced by the mark \x01.
-- uses: merged_cells
SELECT
    count(text) AS value_count,
    count(*) FILTER (regexp_matches(marked, '\x01[123]\d,[\s\v\x85\pZ]\d{4}')) AS written_count,
    count(*) FILTER (regexp_matches(text, '\d{4}.[01]\d.[123]\d')) AS numeric_count,
    count(*) FILTER (regexp_matches(marked, '\x01\d{4}')) AS month_count,
    count(*) FILTER (regexp_matches(text, '\d{4}')) AS year_count,
    value_count - year_count AS unmatched_count
FROM (
    SELECT text, regexp_replace(
        replace(text, chr(1), '?'),
        '(January|February|March|April|May|June|July|August|September|October|November|December)'
            || '[\s\v\x85\pZ]',
        chr(1),
        'g'
    ) AS marked
    FROM merged_cells
    WHERE field = 'Release date'
)
