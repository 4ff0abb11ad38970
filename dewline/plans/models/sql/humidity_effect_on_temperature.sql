-- uses: labelled_readings
SELECT season, count(*) AS reading_count,
       CASE WHEN least(sum(t * t), sum(h * h)) >= 1e-9 THEN sum(t * h) / sum(h * h) END AS degrees_per_point,
       degrees_per_point * sum(t * h) / sum(t * t) AS r_squared
FROM (SELECT season, temperature_celsius - avg(temperature_celsius) OVER w AS t,
             relative_humidity - avg(relative_humidity) OVER w AS h
      FROM labelled_readings WINDOW w AS (PARTITION BY sensor_id, season, hour(measured_at)))
GROUP BY season
