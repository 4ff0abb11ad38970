-- uses: usable_readings
SELECT sensor_id, site_id, room_kind, date_trunc('hour', measured_at) AS hour_start,
       avg(temperature_celsius) AS temperature, avg(relative_humidity) AS humidity
FROM usable_readings JOIN sensors USING (sensor_id)
WHERE site_id IS NOT NULL
GROUP BY ALL
