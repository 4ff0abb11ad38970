-- uses: daily_temperatures
WITH baselines AS (
    SELECT sensor_id AS owner, month(reading_date) AS month, avg(daily_mean) AS usual_mean,
           stddev_samp(daily_mean) AS deviation, count(*)::INT AS baseline_days
    FROM daily_temperatures GROUP BY ALL HAVING baseline_days >= 10 AND deviation >= 0.001
)
SELECT sensor_id, reading_date, daily_mean, usual_mean, (daily_mean - usual_mean) / deviation AS z_score, baseline_days
FROM daily_temperatures JOIN baselines ON owner = sensor_id AND month = month(reading_date)
WHERE abs(z_score) > 2
