-- uses: labelled_readings
SELECT sensor_id, season,
       median(temperature_celsius) FILTER (day_night = 'giorno') AS day_temperature,
       median(temperature_celsius) FILTER (day_night = 'notte') AS night_temperature,
       round(day_temperature - night_temperature, 4) AS temperature_gap,
       round(median(relative_humidity) FILTER (day_night = 'giorno')
             - median(relative_humidity) FILTER (day_night = 'notte'), 4) AS humidity_gap
FROM labelled_readings GROUP BY sensor_id, season
