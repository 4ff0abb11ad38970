-- uses: usable_readings
SELECT site_id, time_bucket(INTERVAL 30 MINUTE, measured_at) - to_minutes(earlier) AS window_start,
       count(*) AS reading_count, min(temperature_celsius) AS min_temperature,
       max(temperature_celsius) AS max_temperature, avg(relative_humidity) AS mean_humidity
FROM (SELECT *, unnest([0, 30, 60, 90]) AS earlier FROM usable_readings JOIN sensors USING (sensor_id))
WHERE site_id IS NOT NULL GROUP BY ALL
