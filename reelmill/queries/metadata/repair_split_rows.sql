SELECT
    row_no, is_repaired, adult, belongs_to_collection, budget, genres, id, imdb_id,
    original_language, original_title,
    if(is_repaired, concat(overview, chr(10), tail.adult), overview) AS overview,
    if(is_repaired, tail.belongs_to_collection, popularity) AS popularity,
    if(is_repaired, tail.budget, production_companies) AS production_companies,
    if(is_repaired, tail.genres, production_countries) AS production_countries,
    if(is_repaired, tail.id, release_date) AS release_date,
    if(is_repaired, tail.imdb_id, revenue) AS revenue,
    if(is_repaired, tail.original_language, runtime) AS runtime,
    if(is_repaired, tail.original_title, spoken_languages) AS spoken_languages,
    if(is_repaired, tail.overview, tagline) AS tagline,
    if(is_repaired, tail.popularity, title) AS title,
    if(is_repaired, tail.production_companies, video) AS video,
    if(is_repaired, tail.production_countries, vote_average) AS vote_average,
    if(is_repaired, tail.release_date, vote_count) AS vote_count
FROM (
    SELECT
        *,
        lead(whole) OVER in_order AS tail,
        is_head AND lead(is_tail, 1, false) OVER in_order AS is_repaired,
        is_tail AND lag(is_head, 1, false) OVER in_order AS is_absorbed
    FROM (
        SELECT
            *,
            movie_metadata AS whole,
            coalesce(adult IN ('True', 'False'), false) AS has_flag,
            coalesce(
                revenue, runtime, spoken_languages, tagline, title, video, vote_average, vote_count
            ) IS NULL AS ends_early,
            has_flag AND ends_early AND coalesce(
                popularity, production_companies, production_countries, release_date
            ) IS NULL AS is_head,
            NOT has_flag AND ends_early AS is_tail
        FROM movie_metadata
    )
    WINDOW in_order AS (ORDER BY row_no)
)
WHERE NOT is_absorbed
