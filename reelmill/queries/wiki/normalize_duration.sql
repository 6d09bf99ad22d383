-- uses: duration_values
SELECT seq, field, hours, extra_minutes, plain_minutes, running_time FROM duration_values
