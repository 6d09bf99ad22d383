-- The typed metadata rows that are screened in.
-- uses: typed_exports
SELECT
    row_no, belongs_to_collection, budget, genres, id, imdb_id, original_language, original_title,
    overview, popularity, production_companies, production_countries, release_date, revenue,
    runtime, spoken_languages, tagline, title, video, vote_average, vote_count
FROM typed_exports
WHERE NOT is_update AND adult = 'False'
