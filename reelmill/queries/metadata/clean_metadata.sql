-- uses: kept_metadata
SELECT * FROM kept_metadata
