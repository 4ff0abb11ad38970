-- uses: winning_readings
WITH linked AS (
    SELECT *, lag(relative_humidity) OVER w > 70 AND measured_at <= lag(measured_at) OVER w + INTERVAL 2 HOUR AS continues
    FROM winning_readings JOIN sensors USING (sensor_id) WHERE room_kind <> 'outdoor'
    WINDOW w AS (PARTITION BY sensor_id ORDER BY measured_at)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS episode
    FROM linked WHERE relative_humidity > 70
)
SELECT sensor_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS reading_count,
       max(relative_humidity) AS peak_humidity, avg(temperature_celsius) AS mean_temperature
FROM numbered GROUP BY sensor_id, episode HAVING ended_at >= started_at + INTERVAL 6 HOUR
