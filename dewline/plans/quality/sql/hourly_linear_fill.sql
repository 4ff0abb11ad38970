-- uses: usable_readings
WITH observed AS (
    SELECT sensor_id, date_trunc('hour', measured_at) AS hour_start, median(temperature_celsius) AS t,
           median(relative_humidity) AS h
    FROM usable_readings GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER w) AS hours, lead(t) OVER w AS next_t,
           lead(h) OVER w AS next_h
    FROM observed WINDOW w AS (PARTITION BY sensor_id ORDER BY hour_start)
)
SELECT sensor_id, hour_start, t AS median_temperature, h AS median_humidity, false AS interpolated FROM observed
UNION ALL
SELECT sensor_id, hour_start + to_hours(step), t + (next_t - t) * (step / hours), h + (next_h - h) * (step / hours), true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps WHERE hours <= 25)
