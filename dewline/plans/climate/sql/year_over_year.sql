-- uses: labelled_readings
WITH seasons AS (
    SELECT year, season, count(*) AS reading_count, median(temperature_celsius) AS median_temperature,
           median(relative_humidity) AS median_humidity
    FROM labelled_readings GROUP BY ALL
)
SELECT now.*, round(now.median_temperature - earlier.median_temperature, 4) AS temperature_change,
       round(now.median_humidity - earlier.median_humidity, 4) AS humidity_change
FROM seasons AS now LEFT JOIN seasons AS earlier ON earlier.season = now.season AND earlier.year = now.year - 1
