-- One typed row per wiki film.
-- uses: first_pages, merged_cells, money_values, date_values, duration_values
SELECT first_pages.*, box_office, budget, release_date, running_time, lists.* EXCLUDE (seq)
FROM first_pages
LEFT JOIN (
    SELECT
        seq,
        max(dollars) FILTER (field = 'Box office') AS box_office,
        max(dollars) FILTER (field = 'Budget') AS budget
    FROM money_values
    WHERE stage = 'collapsed'
    GROUP BY seq
) USING (seq)
LEFT JOIN (
    SELECT DISTINCT seq, release_date
    FROM date_values JOIN merged_cells USING (seq, text)
    WHERE merged_cells.field = 'Release date'
) USING (seq)
LEFT JOIN (
    SELECT DISTINCT seq, running_time
    FROM duration_values JOIN merged_cells USING (seq, text)
    WHERE merged_cells.field = 'Running time'
) USING (seq)
LEFT JOIN (
    SELECT
        seq,
        max(entries) FILTER (field = 'Country') AS country,
        max(entries) FILTER (field = 'Language') AS languages,
        max(entries) FILTER (field = 'Production company(s)') AS production_companies,
        max(entries) FILTER (field = 'Distributor') AS distributor,
        max(entries) FILTER (field = 'Producer(s)') AS producers,
        max(entries) FILTER (field = 'Director') AS director,
        max(entries) FILTER (field = 'Starring') AS starring,
        max(entries) FILTER (field = 'Cinematography') AS cinematography,
        max(entries) FILTER (field = 'Editor(s)') AS editors,
        max(entries) FILTER (field = 'Writer(s)') AS writers,
        max(entries) FILTER (field = 'Composer(s)') AS composers,
        max(entries) FILTER (field = 'Based on') AS based_on
    FROM merged_cells
    GROUP BY seq
) AS lists USING (seq)
