-- Every delivered ratings line with its status and typed fields.
SELECT
    line_id,
    file_name,
    try_cast(fields[1] AS BIGINT) AS user_id,
    try_cast(fields[2] AS BIGINT) AS movie_id,
    try_cast(fields[3] AS DOUBLE) AS rating,
    try_cast(fields[4] AS BIGINT) AS rated_epoch,
    CASE
        WHEN line_text IN ('', 'userId,movieId,rating,timestamp') THEN 'skipped'
        WHEN len(fields) = 4
            AND regexp_full_match(fields[3], '(-?\d+(\.\d+)?)?')
            AND list_bool_and([
                each = '' OR regexp_full_match(each, '-?\d+')
                    AND try_cast(each AS BIGINT) IS NOT NULL
                FOR each IN [fields[1], fields[2], fields[4]]
            ]) THEN 'loaded'
        ELSE 'rejected'
    END AS status
FROM (
    SELECT *, [trim(each, ' ') FOR each IN string_split(line_text, ',')] AS fields FROM rating_lines
)
