-- uses: daily_temperatures
WITH marked AS (
    SELECT sensor_id, reading_date, 'hot' AS spell_kind, highest AS extreme FROM daily_temperatures WHERE highest >= 30
    UNION ALL SELECT sensor_id, reading_date, 'frost', lowest FROM daily_temperatures WHERE lowest < 0
), numbered AS (
    SELECT marked.*, reading_date - row_number() OVER (PARTITION BY sensor_id, spell_kind ORDER BY reading_date)::INT AS run
    FROM marked JOIN sensors USING (sensor_id) WHERE room_kind = 'outdoor'
)
SELECT sensor_id, spell_kind, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*)::INT AS day_count,
       arg_max(extreme, abs(extreme)) AS extreme_temperature
FROM numbered GROUP BY sensor_id, spell_kind, run HAVING day_count >= 3
