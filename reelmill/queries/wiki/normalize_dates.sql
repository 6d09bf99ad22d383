-- uses: date_values
SELECT seq, field, date_form, release_date FROM date_values
