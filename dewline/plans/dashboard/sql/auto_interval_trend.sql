-- uses: usable_readings
WITH shown AS (
    SELECT range_name, usable_readings.*
    FROM usable_readings JOIN (VALUES ('2h', 2), ('7d', 168), ('90d', 2160)) AS ranges(range_name, hours)
        ON measured_at > (SELECT max(measured_at) FROM usable_readings) - to_hours(hours)
    UNION ALL SELECT 'all', * FROM usable_readings
), widths(bucket_width, length) AS (
    VALUES ('1s', '1 second'), ('5s', '5 seconds'), ('10s', '10 seconds'), ('30s', '30 seconds'),
           ('1m', '1 minute'), ('5m', '5 minutes'), ('10m', '10 minutes'), ('30m', '30 minutes'),
           ('1h', '1 hour'), ('3h', '3 hours'), ('12h', '12 hours'), ('1d', '1 day'), ('7d', '7 days'),
           ('1mo', '1 month'), ('3mo', '3 months'), ('1y', '1 year')
), chosen AS (
    SELECT range_name, arg_min(bucket_width, epoch(length::INTERVAL)) AS bucket_width, min(length::INTERVAL) AS width
    FROM (SELECT range_name, epoch(max(measured_at) - min(measured_at)) AS span FROM shown GROUP BY ALL)
    JOIN widths ON epoch(length::INTERVAL) * 50 >= span OR bucket_width = '1y'
    GROUP BY range_name
)
SELECT range_name, time_bucket(width, measured_at) AS bucket_start, bucket_width, count(*) AS reading_count,
       median(temperature_celsius) AS median_temperature, median(relative_humidity) AS median_humidity
FROM shown JOIN chosen USING (range_name) GROUP BY ALL
