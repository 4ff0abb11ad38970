-- What the message for each cloud poll says; its JSON layout is left open.
-- uses: decoded_records
SELECT source_id AS poll_id, sensor_id, measured_at, temperature_celsius, relative_humidity, 'Sensor' AS message_key
FROM decoded_records WHERE source = 'api'
