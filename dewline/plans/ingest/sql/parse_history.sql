-- uses: decoded_records, line_texts
SELECT line_id, line_texts.sensor_id, measured_at, temperature_celsius, relative_humidity,
       coalesce(local_rule, if(measured_at IS NULL, 'unreadable', 'iso')) AS time_rule
FROM decoded_records JOIN line_texts ON line_id = source_id
WHERE source = 'history' AND accepted
