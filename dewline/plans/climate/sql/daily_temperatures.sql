-- uses: usable_readings
SELECT sensor_id, reading_date, avg(temperature_celsius) AS daily_mean, min(temperature_celsius) AS lowest,
       max(temperature_celsius) AS highest
FROM usable_readings GROUP BY ALL
