-- uses: delivered_records
SELECT
    file_id,
    position::BIGINT AS position,
    item.key AS field,
    CASE item.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS kind,
    CASE item.type
        WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN item.value ->> '$[*]' ELSE [item.value ->> '$']
    END AS entries
FROM delivered_records, json_each(record) AS item
