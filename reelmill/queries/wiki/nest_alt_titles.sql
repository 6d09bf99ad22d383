-- uses: wiki_pages, cells, alt_title_keys
SELECT seq, alt_titles, (key_count - coalesce(len(alt_titles), 0))::INTEGER AS other_keys
FROM wiki_pages
LEFT JOIN (
    SELECT seq, list({'label': field, 'titles': entries} ORDER BY field) AS alt_titles
    FROM cells SEMI JOIN alt_title_keys USING (field)
    GROUP BY seq
) USING (seq)
