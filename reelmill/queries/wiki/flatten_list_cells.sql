-- uses: cells
SELECT seq, field, len(entries)::INTEGER AS entry_count, text AS flat_text
FROM cells
WHERE kind = 'list' AND field IN ('Box office', 'Budget', 'Release date', 'Running time')
