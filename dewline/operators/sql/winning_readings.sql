-- One usable reading per sensor and time.
-- uses: usable_readings
SELECT * FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY sensor_id, measured_at
                           ORDER BY ingested_at DESC, temperature_celsius DESC, relative_humidity DESC) = 1
