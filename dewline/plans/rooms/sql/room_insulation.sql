-- uses: usable_readings
WITH placed AS (
    SELECT *, date_trunc('hour', measured_at) AS hour FROM usable_readings JOIN sensors USING (sensor_id)
), indoor AS (
    SELECT sensor_id, site_id, hour, avg(temperature_celsius) AS inside FROM placed
    WHERE room_kind <> 'outdoor' GROUP BY ALL
), outdoor AS (
    SELECT site_id, hour, avg(temperature_celsius) AS outside, unnest(range(13))::INT AS lag_hours FROM placed
    WHERE room_kind = 'outdoor' GROUP BY site_id, hour
), fits AS (
    SELECT sensor_id, indoor.site_id, lag_hours, count(*) AS pair_count, corr(inside, outside) AS correlation,
           regr_slope(inside, outside) AS gain
    FROM indoor JOIN outdoor ON outdoor.site_id = indoor.site_id AND outdoor.hour + to_hours(lag_hours) = indoor.hour
    GROUP BY ALL HAVING pair_count >= 48 AND stddev_samp(inside) > 0.001 AND stddev_samp(outside) > 0.001
)
SELECT * FROM fits QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY round(correlation, 9) DESC, lag_hours) = 1
