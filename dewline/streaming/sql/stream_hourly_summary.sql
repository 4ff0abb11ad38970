-- uses: usable_readings
SELECT sensor_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS reading_count,
       min(temperature_celsius) AS min_temperature, avg(temperature_celsius) AS mean_temperature,
       max(temperature_celsius) AS max_temperature, avg(relative_humidity) AS mean_humidity
FROM usable_readings GROUP BY ALL
