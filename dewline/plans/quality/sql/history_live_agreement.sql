-- uses: decoded_records
WITH minutes AS (
    SELECT source = 'history' AS is_history, sensor_id, date_trunc('minute', measured_at) AS minute,
           median(temperature_celsius) AS t, median(relative_humidity) AS h
    FROM decoded_records WHERE usable AND source <> 'topic' GROUP BY ALL
)
SELECT sensor_id, count(*) AS matched_minutes, median(round(history.t - live.t, 4)) AS temperature_bias,
       median(round(history.h - live.h, 4)) AS humidity_bias, max(abs(round(history.t - live.t, 4))) AS max_temperature_gap
FROM minutes AS history JOIN minutes AS live USING (sensor_id, minute)
WHERE history.is_history AND NOT live.is_history GROUP BY ALL
