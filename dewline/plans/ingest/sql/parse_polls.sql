-- uses: decoded_records
SELECT source, source_id AS poll_id, sensor_id, measured_at, temperature_celsius, relative_humidity
FROM decoded_records WHERE source IN ('api', 'hub') AND accepted
