-- uses: labelled_readings
SELECT sensor_id, measured_at, temperature_celsius, relative_humidity, temp_bin, season, day_night
FROM labelled_readings
WHERE measured_at > (SELECT max(measured_at) FROM labelled_readings) - INTERVAL 1 YEAR
  AND season IN ('Primavera', 'Autunno') AND day_night = 'notte'
