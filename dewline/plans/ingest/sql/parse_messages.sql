-- uses: decoded_records
SELECT source_id AS message_id, sensor_id, measured_at, temperature_celsius, relative_humidity
FROM decoded_records WHERE source = 'topic' AND accepted
