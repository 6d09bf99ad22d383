-- The rows of both metadata exports with their numbers and dates typed; unreadable ones are null.
SELECT
    * EXCLUDE (
        video, budget, id, vote_count, popularity, revenue, runtime, vote_average, release_date
    ),
    coalesce(video = 'True', false) AS video,
    try_cast(
        regexp_extract(COLUMNS('^(budget|id|vote_count)$'), '^ *([+-]?\d+) *$', 1) AS BIGINT
    ) AS '\1',
    try_cast(nullif(nullif(try_cast(regexp_extract(
        COLUMNS('^(popularity|revenue|runtime|vote_average)$'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$',
        1
    ) AS DOUBLE), 'inf'), '-inf') AS DOUBLE) AS '\1',
    try_cast(
        regexp_extract(replace(release_date, '0000-', '?'), '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE
    ) AS release_date
FROM (
    SELECT false AS is_update, * FROM movie_metadata
    UNION ALL
    SELECT true, * FROM metadata_updates
)
