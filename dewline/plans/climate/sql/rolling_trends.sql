-- uses: daily_temperatures
SELECT now.sensor_id, now.reading_date, any_value(now.daily_mean) AS daily_mean,
       avg(past.daily_mean) FILTER (now.reading_date - past.reading_date < 7) AS mean_7d,
       avg(past.daily_mean) FILTER (now.reading_date - past.reading_date < 30) AS mean_30d,
       avg(past.daily_mean) AS mean_90d, count(*)::INT AS days_in_90d
FROM daily_temperatures AS now JOIN daily_temperatures AS past
    ON past.sensor_id = now.sensor_id AND now.reading_date - past.reading_date BETWEEN 0 AND 89
GROUP BY now.sensor_id, now.reading_date
