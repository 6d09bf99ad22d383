-- uses: money_values
SELECT
    seq,
    stripped.text AS stripped_text,
    collapsed.dollars AS dollars_before,
    stripped.dollars AS dollars_after
FROM money_values AS collapsed JOIN money_values AS stripped USING (seq, field)
WHERE field = 'Budget' AND collapsed.stage = 'collapsed' AND stripped.stage = 'stripped'
    AND collapsed.text <> stripped.text
