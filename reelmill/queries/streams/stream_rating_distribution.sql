-- uses: catalogue, star_counts
SELECT kaggle_id, title, coalesce(COLUMNS('^rating_.*'), 0) AS '\0'
FROM catalogue LEFT JOIN star_counts ON movie_id = kaggle_id AND NOT is_delivery
