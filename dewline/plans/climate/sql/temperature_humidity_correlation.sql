-- uses: labelled_readings
SELECT coalesce(labelled_readings.season, 'all') AS season, coalesce(labelled_readings.day_night, 'all') AS day_night,
       count(*) AS reading_count,
       CASE WHEN min(temperature_celsius) < max(temperature_celsius) AND min(relative_humidity) < max(relative_humidity)
            THEN corr(temperature_celsius, relative_humidity) END AS correlation
FROM labelled_readings GROUP BY CUBE (labelled_readings.season, labelled_readings.day_night) HAVING count(*) > 0
