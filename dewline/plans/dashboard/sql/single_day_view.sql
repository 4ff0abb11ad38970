-- uses: usable_readings
SELECT sensor_id, time_bucket(INTERVAL 30 MINUTE, measured_at) AS bucket_start, count(*) AS reading_count,
       median(temperature_celsius) AS median_temperature, median(relative_humidity) AS median_humidity
FROM usable_readings WHERE reading_date = DATE '2024-09-09' GROUP BY ALL
