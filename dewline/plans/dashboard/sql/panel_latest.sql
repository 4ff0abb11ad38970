-- uses: usable_readings
WITH newest AS (
    SELECT * FROM usable_readings ORDER BY measured_at DESC, temperature_celsius DESC, relative_humidity DESC LIMIT 1
), gauges AS (
    SELECT 'temperature' AS measure, measured_at, temperature_celsius AS latest_value FROM newest
    UNION ALL SELECT 'humidity', measured_at, relative_humidity FROM newest
)
SELECT gauges.*, low || '-' || high AS band
FROM gauges LEFT JOIN (VALUES (0, 10), (10, 20), (20, 30), (30, 35), (40, 100)) AS bands(low, high)
    ON latest_value >= low AND latest_value < high
