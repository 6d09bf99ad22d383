-- Each record's cells after synonyms are merged.
-- uses: cells, synonyms
SELECT seq, coalesce(target, cells.field) AS field, kind, entries, text
FROM cells LEFT JOIN synonyms ON cells.field = synonyms.field
QUALIFY row_number() OVER (PARTITION BY seq, coalesce(target, cells.field) ORDER BY precedence) = 1
