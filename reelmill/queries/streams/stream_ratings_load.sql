-- uses: parsed_lines
SELECT line_id, user_id, movie_id, rating, rated_epoch FROM parsed_lines WHERE status = 'loaded'
