-- uses: merged_cells
SELECT seq, field, entries FROM merged_cells
