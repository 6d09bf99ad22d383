-- uses: wiki_pages, first_pages, merged_cells, alt_title_keys
WITH film_cells AS (
    SELECT seq, 'imdb_id' AS field, imdb_id IS NOT NULL AS is_filled FROM wiki_pages
    UNION ALL
    SELECT seq, 'alt_titles', true FROM merged_cells SEMI JOIN alt_title_keys USING (field)
    UNION ALL
    SELECT seq, field, kind <> 'null' FROM merged_cells ANTI JOIN alt_title_keys USING (field)
    WHERE field <> 'imdb_id'
    UNION ALL
    SELECT NULL, 'imdb_id', false
),
filled AS (
    SELECT
        field,
        count(DISTINCT seq) FILTER (is_filled AND seq IN (SELECT seq FROM first_pages)) AS films,
        (SELECT count(*) FROM first_pages) AS film_count
    FROM film_cells LEFT JOIN wiki_pages USING (seq)
    WHERE verdict = 'film' OR seq IS NULL
    GROUP BY field
)
SELECT
    field, film_count - films AS null_count, film_count, 10 * null_count < 9 * film_count AS is_kept
FROM filled
