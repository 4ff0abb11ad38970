-- uses: labelled_readings
SELECT coalesce(room_kind, 'unknown') AS room_kind, season,
       hour(timezone(coalesce(zones.name, 'Europe/Rome'), timezone('UTC', measured_at)))::INT AS local_hour,
       count(*) AS reading_count, median(temperature_celsius) AS median_temperature,
       median(relative_humidity) AS median_humidity
FROM labelled_readings LEFT JOIN sensors USING (sensor_id) LEFT JOIN sites USING (site_id)
LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone
GROUP BY ALL
