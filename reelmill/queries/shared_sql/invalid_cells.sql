-- The cells of screened-in metadata rows on which strict conversion fails.
-- uses: kept_metadata
SELECT row_no, column_name, raw_text, if(raw_text IS NULL, 'missing', 'unreadable') AS problem
FROM (
    SELECT
        row_no,
        unnest(['budget', 'id', 'popularity', 'release_date']) AS column_name,
        unnest([raw.budget, raw.id, raw.popularity, raw.release_date]) AS raw_text,
        unnest([
            typed.budget IS NULL, typed.id IS NULL, typed.popularity IS NULL,
            typed.release_date IS NULL
        ]) AS is_unread
    FROM movie_metadata AS raw JOIN kept_metadata AS typed USING (row_no)
)
WHERE is_unread AND (raw_text IS NOT NULL OR column_name = 'budget')
