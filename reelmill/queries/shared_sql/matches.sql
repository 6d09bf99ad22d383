-- Each wiki film (the struct "wiki") with each of its metadata rows (the struct "meta").
-- uses: films, kept_metadata
SELECT films AS wiki, kept_metadata AS meta
FROM films JOIN kept_metadata ON films.imdb_id = kept_metadata.imdb_id
