-- uses: winning_readings
WITH held AS (
    SELECT *, least(coalesce(epoch_us(lead(measured_at) OVER (PARTITION BY sensor_id ORDER BY measured_at))
                             - epoch_us(measured_at), 0), 3600000000) AS duration
    FROM winning_readings JOIN sensors USING (sensor_id) JOIN room_limits USING (room_kind)
)
SELECT sensor_id, date_trunc('month', measured_at)::DATE AS month_start, sum(duration) / 1e6 AS covered_seconds,
       sum(if(temperature_celsius < min_temperature, duration, 0)) / 1e6 AS cold_seconds,
       sum(if(temperature_celsius > max_temperature, duration, 0)) / 1e6 AS warm_seconds,
       sum(if(relative_humidity < min_humidity, duration, 0)) / 1e6 AS dry_seconds,
       sum(if(relative_humidity > max_humidity, duration, 0)) / 1e6 AS damp_seconds
FROM held GROUP BY ALL
