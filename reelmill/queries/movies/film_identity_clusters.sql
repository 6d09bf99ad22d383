-- uses: wiki_pages, typed_exports
WITH RECURSIVE mentions AS (
    SELECT imdb_id, 'url ' || nullif(url, '') AS tie FROM wiki_pages WHERE imdb_id IS NOT NULL
    UNION
    SELECT imdb_id, 'id ' || id FROM typed_exports
    WHERE NOT is_update AND regexp_full_match(imdb_id, 'tt[0-9]{7}')
),
links AS (
    SELECT DISTINCT one.imdb_id AS near, other.imdb_id AS far
    FROM mentions AS one JOIN mentions AS other USING (tie)
),
reachable(imdb_id, reached) AS (
    SELECT DISTINCT imdb_id, imdb_id FROM mentions
    UNION
    SELECT imdb_id, far FROM reachable JOIN links ON near = reached
)
SELECT imdb_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY imdb_id
