-- uses: usable_readings
WITH bands(low, high) AS (
    VALUES (0, 10), (10, 20), (20, 30), (30, 35), (40, 100)
), newest AS (
    SELECT sensor_id, measured_at, temperature_celsius, relative_humidity FROM usable_readings
    QUALIFY row_number() OVER (PARTITION BY sensor_id
                               ORDER BY measured_at DESC, temperature_celsius DESC, relative_humidity DESC) = 1
)
SELECT newest.*, t.low || '-' || t.high AS temperature_band, h.low || '-' || h.high AS humidity_band
FROM newest
LEFT JOIN bands AS t ON temperature_celsius >= t.low AND temperature_celsius < t.high
LEFT JOIN bands AS h ON relative_humidity >= h.low AND relative_humidity < h.high
