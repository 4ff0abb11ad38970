-- uses: usable_readings
SELECT site_id, date_trunc('month', reading_date)::DATE AS month_start, count(*)::INT AS day_count,
       round(sum(greatest(18 - midpoint, 0)), 4) AS heating, round(sum(greatest(midpoint - 24, 0)), 4) AS cooling,
       round(sum(greatest(midpoint - 10, 0)), 4) AS growing
FROM (SELECT site_id, reading_date, (min(temperature_celsius) + max(temperature_celsius)) / 2 AS midpoint
      FROM usable_readings JOIN sensors USING (sensor_id)
      WHERE room_kind = 'outdoor' AND site_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
