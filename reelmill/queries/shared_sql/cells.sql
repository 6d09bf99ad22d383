-- One row per wiki record and key, with the value as a list of entries and as one text.
SELECT *, CASE WHEN entries IS NOT NULL THEN coalesce(array_to_string(entries, ' '), '') END AS text
FROM (
    SELECT
        seq,
        item.key AS field,
        CASE item.type
            WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
            ELSE 'number'
        END AS kind,
        CASE item.type
            WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN item.value ->> '$[*]'
            ELSE [item.value ->> '$']
        END AS entries
    FROM wiki_records, json_each(record_json) AS item
)
