-- The form and the day of the first date in every release date cell.
-- uses: cells
WITH mentions AS (
    SELECT
        seq,
        field,
        text,
        'January|February|March|April|May|June|July|August|September|October|November|December'
            AS names,
        regexp_extract(
            text,
            replace(replace('(M)_[123]\d,_\d{4}|\d{4}.[01]\d.[123]\d|(M)_\d{4}|\d{4}', 'M', names),
                '_', '[\s\v\x85\pZ]')
        ) AS mention,
        list_position(string_split(names, '|'), regexp_extract(mention, '^[A-Za-z]+')) AS month_no,
        CASE
            WHEN month_no IS NOT NULL THEN if(contains(mention, ','), 1, 3)
            WHEN length(mention) = 10 THEN 2
            WHEN length(mention) = 4 THEN 4
        END AS date_form
    FROM cells
    WHERE field IN ('Released', 'Release Date', 'Original release', 'Release date')
)
SELECT seq, field, text, date_form, if(year(named_day) > 0, named_day, NULL) AS release_date
FROM (
    SELECT *, try_cast(CASE date_form
        WHEN 1 THEN concat_ws('-', right(mention, 4), month_no, mention[-8:-7])
        WHEN 2 THEN concat_ws('-', mention[1:4], mention[6:7], mention[9:10])
        WHEN 3 THEN concat_ws('-', right(mention, 4), month_no, 1)
        WHEN 4 THEN concat_ws('-', mention, 1, 1)
    END AS DATE) AS named_day
    FROM mentions
)
