-- uses: utc_readings
SELECT ingested_at::DATE AS ingested_on, count(*) AS row_count, count(*) - count(measured_at) AS untimed,
       count(measured_at) FILTER (copy_no > 1) AS repeats, count(*) FILTER (delay > 3600) AS late,
       count(*) FILTER (delay < 0) AS early, median(delay) AS median_lag, max(delay) AS max_lag
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(measured_at)) / 1e6 AS delay,
             row_number() OVER (PARTITION BY sensor_id, measured_at ORDER BY ingested_at) AS copy_no
      FROM utc_readings)
GROUP BY ALL
