-- uses: films
SELECT * FROM films
