-- uses: indoor_outdoor_difference, winning_readings, date_labels
WITH air AS (
    SELECT *, ln(relative_humidity / 100) + 17.62e0 * temperature_celsius / (243.12e0 + temperature_celsius) AS gamma,
           243.12e0 * gamma / (17.62e0 - gamma) AS dew_point
    FROM winning_readings
    WHERE relative_humidity > 0 AND relative_humidity <= 100 AND temperature_celsius BETWEEN -45 AND 60
)
SELECT inside.sensor_id, season, count(*) AS pair_count, avg(inside.dew_point) AS mean_dew_point,
       avg((inside.dew_point - outside.dew_point > 2 + 1e-9)::INT) AS drying_share,
       avg((inside.dew_point - outside.temperature_celsius > 1e-9)::INT) AS condensation_share
FROM indoor_outdoor_difference AS pairs
JOIN air AS inside USING (sensor_id, measured_at)
JOIN air AS outside ON outside.sensor_id = outdoor_sensor_id AND outside.measured_at = outdoor_measured_at
JOIN date_labels ON date_labels.reading_date = inside.reading_date
GROUP BY ALL
