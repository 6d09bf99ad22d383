-- uses: matches
SELECT
    meta.row_no, wiki.seq, wiki.imdb_id,
    wiki.title AS title_wiki, meta.title AS title_kaggle,
    wiki.running_time, meta.runtime,
    wiki.budget AS budget_wiki, meta.budget AS budget_kaggle,
    wiki.box_office, meta.revenue,
    wiki.release_date AS release_date_wiki, meta.release_date AS release_date_kaggle,
    wiki.languages, meta.original_language,
    wiki.production_companies AS production_companies_wiki, meta.production_companies
FROM matches
