-- uses: utc_readings
WITH gaps AS (
    SELECT sensor_id, measured_at AS last_seen,
           lead(measured_at) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS next_seen,
           epoch_us(coalesce(next_seen, max(measured_at) OVER ())) - epoch_us(measured_at) AS silence
    FROM (SELECT DISTINCT sensor_id, measured_at FROM utc_readings WHERE measured_at IS NOT NULL)
)
SELECT sensor_id, last_seen, next_seen, silence // 1000000 AS silent_seconds FROM gaps WHERE silence > 21600000000
