-- uses: usable_readings, date_labels
WITH nearby AS (
    SELECT starts_on, season, starts_on + days::INT AS reading_date, days >= 0 AS is_after
    FROM (SELECT reading_date AS starts_on, season, unnest(range(-14, 14)) AS days
          FROM date_labels WHERE day = 21 AND month IN (3, 6, 9, 12))
)
SELECT sensor_id, starts_on, season, count(*) FILTER (NOT is_after) AS count_before,
       count(*) FILTER (is_after) AS count_after,
       avg(temperature_celsius) FILTER (is_after) - avg(temperature_celsius) FILTER (NOT is_after) AS temperature_shift,
       avg(relative_humidity) FILTER (is_after) - avg(relative_humidity) FILTER (NOT is_after) AS humidity_shift
FROM usable_readings JOIN nearby USING (reading_date)
GROUP BY ALL HAVING count_before > 0 AND count_after > 0
