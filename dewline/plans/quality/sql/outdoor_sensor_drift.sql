-- uses: sited_hours
WITH compared AS (
    SELECT sensor_id, site_id, date_trunc('month', hour_start)::DATE AS month_start, count(*) OVER together - 1 AS peers,
           temperature - median(temperature) OVER together AS temperature_gap,
           humidity - median(humidity) OVER together AS humidity_gap
    FROM sited_hours WHERE room_kind = 'outdoor'
    WINDOW together AS (PARTITION BY site_id, hour_start)
), months AS (
    SELECT sensor_id, site_id, month_start, count(*) AS shared_hours, floor(median(peers))::BIGINT AS peer_count,
           median(temperature_gap) AS temperature_bias, median(humidity_gap) AS humidity_bias,
           abs(round(temperature_bias, 6)) > 1 OR abs(round(humidity_bias, 6)) > 5 AS is_off
    FROM compared WHERE peers > 0
    GROUP BY sensor_id, site_id, month_start
)
SELECT * EXCLUDE (is_off),
       is_off AND peer_count >= 2 AND shared_hours >= 24
           AND avg(is_off::INT) OVER (PARTITION BY site_id, month_start) < 0.5 AS needs_recalibration
FROM months
