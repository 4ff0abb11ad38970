-- uses: winning_readings, decoded_records
WITH loaded AS (
    SELECT decoded_records.* FROM decoded_records JOIN history_lines ON line_id = source_id
    WHERE source = 'history' AND usable
    QUALIFY row_number() OVER (PARTITION BY decoded_records.sensor_id, measured_at
                               ORDER BY read_at DESC, line_id DESC) = 1
)
SELECT sensor_id, measured_at,
       coalesce(loaded.temperature_celsius, kept.temperature_celsius) AS temperature_celsius,
       coalesce(loaded.relative_humidity, kept.relative_humidity) AS relative_humidity,
       CASE WHEN loaded.source IS NULL THEN 'untouched'
            WHEN kept.ingested_at IS NULL THEN 'inserted'
            WHEN loaded.temperature_celsius = kept.temperature_celsius
                 AND loaded.relative_humidity = kept.relative_humidity THEN 'confirmed'
            ELSE 'updated' END AS outcome
FROM winning_readings AS kept FULL JOIN loaded USING (sensor_id, measured_at)
