-- uses: winning_readings, usable_readings
SELECT sensor_id, measured_at, temperature_celsius, relative_humidity, ingested_at, copies, conflicting
FROM winning_readings JOIN (
    SELECT sensor_id, measured_at, count(*) AS copies,
           count(DISTINCT (temperature_celsius, relative_humidity)) > 1 AS conflicting
    FROM usable_readings GROUP BY ALL
) USING (sensor_id, measured_at)
