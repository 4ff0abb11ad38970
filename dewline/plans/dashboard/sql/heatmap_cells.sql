-- The exact figures of the heatmap's cells.
-- uses: usable_readings
SELECT (floor(temperature_celsius / 2) * 2)::INT AS temperature_from,
       (floor(relative_humidity / 5) * 5)::INT AS humidity_from,
       count(DISTINCT (sensor_id, whole_second)) AS instants, count(*) AS reading_count
FROM usable_readings GROUP BY ALL
