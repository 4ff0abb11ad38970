-- uses: utc_readings, date_labels
SELECT coalesce(season, 'Inverno') AS season, TRY_CAST(floor(temperature_celsius / 5) * 5 AS INT) AS temp_bin,
       count(*) AS reading_count
FROM utc_readings LEFT JOIN date_labels ON reading_date = measured_at::DATE
GROUP BY ALL
