-- uses: cells
SELECT
    'wiki' AS source,
    field,
    CASE
        WHEN bool_or(kind = 'list') THEN 'array<string>'
        WHEN bool_and(kind = 'number' AND try_cast(text AS BIGINT) IS NOT NULL)
            FILTER (kind <> 'null') THEN 'bigint'
        ELSE 'string'
    END AS type_name,
    count(*) FILTER (kind <> 'null') AS value_count,
    count(*) FILTER (kind = 'number') AS number_count
FROM cells
GROUP BY field
UNION ALL
SELECT
    'metadata',
    field,
    CASE
        WHEN bool_and(text IN ('True', 'False')) THEN 'boolean'
        WHEN bool_and(is_integer) FILTER (text IS NOT NULL) THEN 'bigint'
        WHEN bool_and(is_decimal) FILTER (text IS NOT NULL) THEN 'double'
        ELSE 'string'
    END,
    count(text),
    count(*) FILTER (is_decimal)
FROM (
    SELECT
        field,
        text,
        regexp_full_match(text, ' *[+-]?\d+ *')
            AND try_cast(text AS BIGINT) IS NOT NULL AS is_integer,
        regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false) AS is_decimal
    -- The added row of nulls keeps the fields of an empty table.
    FROM (FROM movie_metadata UNION ALL BY NAME SELECT 0 AS row_no)
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (row_no))))
)
GROUP BY field
