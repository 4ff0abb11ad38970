-- uses: usable_readings
WITH ranges AS (
    SELECT range_name, (SELECT max(measured_at) FROM usable_readings) - length::INTERVAL AS range_start
    FROM (VALUES ('2h', '2 hours'), ('12h', '12 hours'), ('16h', '16 hours'), ('7d', '7 days'), ('30d', '30 days'),
                 ('90d', '90 days'), ('1y', '1 year'), ('2y', '2 years'), ('3y', '3 years')) AS named(range_name, length)
    UNION ALL SELECT 'today', max(reading_date)::TIMESTAMP FROM usable_readings
)
SELECT range_name, range_start, count(*) AS reading_count, min(temperature_celsius) AS min_temperature,
       median(temperature_celsius) AS median_temperature, max(temperature_celsius) AS max_temperature,
       median(relative_humidity) AS median_humidity
FROM ranges JOIN usable_readings ON measured_at >= range_start
WHERE measured_at > range_start OR range_name = 'today'
GROUP BY ALL
