-- The members of the exported documents; their JSON layout is left open.
-- uses: enriched_records
SELECT sensor_id, strftime(measured_at, '%Y-%m-%d %H:%M:%S') AS timestamp_text, temperature_celsius, relative_humidity,
       temp_bin, year, month, day, season, day_night
FROM enriched_records
WHERE source = 'archive' AND finite
