-- uses: decoded_records
SELECT source, source_id, sensor_id, 'Sensor' AS message_key, measured_at, temperature_celsius, relative_humidity
FROM decoded_records
WHERE source IN ('api', 'hub') OR source = 'history' AND source_id NOT IN (
    SELECT line_id FROM history_lines
    WHERE starts_with(line_text, 'Date,') OR line_text = 'Timestamp,Temperature_Celsius,Relative_Humidity')
