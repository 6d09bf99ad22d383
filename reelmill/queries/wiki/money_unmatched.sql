-- uses: money_values
SELECT
    seq,
    field,
    raw.text AS raw_text,
    collapsed.text AS collapsed_text,
    raw.is_recognised AS lost_by_range
FROM money_values AS raw JOIN money_values AS collapsed USING (seq, field)
WHERE raw.stage = 'raw' AND collapsed.stage = 'collapsed' AND NOT collapsed.is_recognised
