-- uses: invalid_cells
SELECT * FROM invalid_cells
