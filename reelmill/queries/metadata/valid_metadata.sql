-- uses: kept_metadata, invalid_cells
SELECT * FROM kept_metadata ANTI JOIN invalid_cells USING (row_no)
