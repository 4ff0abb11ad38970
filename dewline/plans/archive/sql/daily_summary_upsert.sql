-- uses: usable_readings
SELECT sensor_id, reading_date, count(*) AS reading_count, min(temperature_celsius) AS min_temperature,
       median(temperature_celsius) AS median_temperature, max(temperature_celsius) AS max_temperature,
       avg(relative_humidity) AS mean_humidity, max(ingested_at) AS last_ingested_at
FROM usable_readings GROUP BY ALL
