-- The records of the delivered files that are wholly a JSON array of objects.
SELECT file_id, generate_subscripts(records, 1) - 1 AS position, unnest(records) AS record
FROM (
    SELECT file_id, json_extract(document, '$[*]') AS records
    FROM (SELECT file_id, try_cast(file_text AS JSON) AS document FROM wiki_files)
    WHERE json_type(document) = 'ARRAY'
)
WHERE len([each FOR each IN records IF coalesce(json_type(each), 'NULL') <> 'OBJECT']) = 0
