-- uses: usable_readings
WITH checks AS (
    SELECT sensor_id, measured_at, unnest(['cold', 'warm', 'dry', 'damp']) AS alert_kind,
           unnest([temperature_celsius, temperature_celsius, relative_humidity, relative_humidity]) AS amount,
           unnest([min_temperature - temperature_celsius, temperature_celsius - max_temperature,
                   min_humidity - relative_humidity, relative_humidity - max_humidity]) AS excess
    FROM usable_readings JOIN sensors USING (sensor_id) JOIN room_limits USING (room_kind)
), linked AS (
    SELECT *, measured_at <= lag(measured_at) OVER (PARTITION BY sensor_id, alert_kind ORDER BY measured_at)
                             + INTERVAL 100 MINUTE AS continues
    FROM checks WHERE excess > 0
)
SELECT sensor_id, alert_kind, min(measured_at) AS first_at, max(measured_at) AS last_at, count(*) AS breach_count,
       arg_max(amount, excess) AS worst_value
FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY sensor_id, alert_kind ORDER BY measured_at) AS alert FROM linked)
GROUP BY sensor_id, alert_kind, alert
