-- uses: star_counts
SELECT * EXCLUDE (is_delivery) FROM star_counts WHERE NOT is_delivery
