-- The movies table, with the row_no and seq that each row came from.
-- uses: matches
SELECT
    meta.row_no, wiki.seq,
    meta.imdb_id, meta.id AS kaggle_id, meta.title, meta.original_title, meta.tagline,
    meta.belongs_to_collection, wiki.url AS wikipedia_url, wiki.imdb_link,
    if(meta.runtime = 0, wiki.running_time, meta.runtime) AS runtime,
    if(meta.budget = 0, wiki.budget, meta.budget) AS budget,
    if(meta.revenue = 0, wiki.box_office, meta.revenue) AS revenue,
    meta.release_date, meta.popularity, meta.vote_average, meta.vote_count, meta.genres,
    meta.original_language, meta.overview, meta.spoken_languages, wiki.country,
    meta.production_companies, meta.production_countries, wiki.distributor, wiki.producers,
    wiki.director, wiki.starring, wiki.cinematography, wiki.editors, wiki.writers, wiki.composers,
    wiki.based_on
FROM matches
