-- uses: sited_hours
WITH peers AS (
    SELECT own.sensor_id, other.sensor_id AS peer_sensor_id, count(*) AS shared_hours,
           corr(own.temperature, other.temperature) AS correlation,
           regr_slope(own.temperature, other.temperature) AS slope,
           regr_intercept(own.temperature, other.temperature) AS intercept
    FROM sited_hours AS own JOIN sited_hours AS other USING (site_id, hour_start)
    WHERE own.sensor_id <> other.sensor_id
    GROUP BY ALL
    HAVING count(*) >= 48 AND least(stddev_pop(own.temperature), stddev_pop(other.temperature)) > 0.001
       AND round(correlation, 9) >= 0.8
)
SELECT peers.sensor_id, hour_start, peer_sensor_id, shared_hours, correlation,
       intercept + slope * temperature AS estimated_temperature
FROM peers JOIN sited_hours AS reported ON reported.sensor_id = peer_sensor_id
WHERE hour_start > (SELECT min(hour_start) FROM sited_hours AS own WHERE own.sensor_id = peers.sensor_id)
  AND NOT EXISTS (FROM sited_hours AS own WHERE own.sensor_id = peers.sensor_id AND own.hour_start = reported.hour_start)
QUALIFY row_number() OVER (PARTITION BY peers.sensor_id, hour_start ORDER BY round(correlation, 9) DESC, peer_sensor_id) = 1
