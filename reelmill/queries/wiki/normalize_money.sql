-- uses: money_values
SELECT seq, field, dollars FROM money_values WHERE stage = 'collapsed'
