-- The first three fields of every history line, and its time if that is Rome wall-clock time.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
                   THEN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS quoted
    FROM history_lines
), unquoted AS (
    SELECT *, [nullif(replace(regexp_replace(f, '(?s)^"(.*)"$', '\1'), '""', '"'), '') FOR f IN quoted] AS fields
    FROM split
), clocks AS (
    SELECT *, CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d')
                   THEN try_strptime(fields[1], '%Y-%m-%d %H:%M') END AS wall,
           timezone('Europe/Rome', timezone('UTC', wall - INTERVAL 2 HOUR)) = wall AS fits_summer,
           timezone('Europe/Rome', timezone('UTC', wall - INTERVAL 1 HOUR)) = wall AS fits_winter
    FROM unquoted
)
SELECT line_id, sensor_id, read_at, line_text,
       fields[1] AS timestamp_text, fields[2] AS temperature_text, fields[3] AS humidity_text,
       wall - to_hours(if(fits_summer, 2, 1)) AS local_time,
       CASE fits_summer::INT + fits_winter::INT
           WHEN 0 THEN 'skipped_hour' WHEN 1 THEN 'local' WHEN 2 THEN 'repeated_hour' END AS local_rule
FROM clocks
