-- uses: usable_readings
WITH fields AS (
    SELECT unnest(['temperature', 'humidity', 'temp_bin', 'year']) AS field_name,
           unnest([temperature_celsius, relative_humidity, temp_bin, year(measured_at)]) AS amount
    FROM usable_readings
), ladder AS (
    SELECT unnest([(digit || 'e' || power)::DOUBLE FOR digit IN [1, 2, 5]]) AS width FROM range(-20, 10) AS powers(power)
), chosen AS (
    SELECT field_name, if(span = 0, 1, min(width)) AS bar_width
    FROM (SELECT field_name, max(amount) - min(amount) AS span FROM fields GROUP BY ALL)
    JOIN ladder ON width >= span / 50 AND (width >= 1 OR field_name IN ('temperature', 'humidity'))
    GROUP BY field_name, span
)
SELECT field_name, bar_no, bar_no * bar_width AS bar_from, bar_width, count(*) AS reading_count
FROM (SELECT *, floor(amount / bar_width)::BIGINT AS bar_no FROM fields JOIN chosen USING (field_name))
GROUP BY ALL
