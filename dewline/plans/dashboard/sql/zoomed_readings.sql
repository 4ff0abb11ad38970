-- Each reading once per quick range that holds it, with that range's widths and its own buckets.
-- uses: labelled_readings
WITH clock(now) AS (
    VALUES (TIMESTAMP '2024-09-10 17:20:00')
), ranges(range_name, length) AS (
    VALUES ('2h', '2 hours'), ('12h', '12 hours'), ('16h', '16 hours'), ('7d', '7 days'), ('30d', '30 days'),
           ('90d', '90 days'), ('1y', '1 year'), ('2y', '2 years'), ('3y', '3 years'), ('today', NULL)
), shown AS (
    SELECT range_name, labelled_readings.* FROM labelled_readings, ranges, clock
    WHERE measured_at <= now AND coalesce(measured_at > now - length::INTERVAL, measured_at >= now::DATE)
), steps(name, length) AS (
    VALUES ('1s', '1 second'), ('5s', '5 seconds'), ('10s', '10 seconds'), ('30s', '30 seconds'),
           ('1m', '1 minute'), ('5m', '5 minutes'), ('10m', '10 minutes'), ('30m', '30 minutes'),
           ('1h', '1 hour'), ('3h', '3 hours'), ('12h', '12 hours'), ('1d', '1 day'), ('7d', '7 days'),
           ('1mo', '1 month'), ('3mo', '3 months'), ('1y', '1 year')
), ladder AS (
    SELECT unnest([(digit || 'e' || power)::DOUBLE FOR digit IN [1, 2, 5]]) AS width FROM range(-20, 10) AS powers(power)
), spans AS (
    SELECT range_name, epoch(max(measured_at) - min(measured_at)) AS seconds, max(temp_bin) - min(temp_bin) AS bins,
           max(temperature_celsius) - min(temperature_celsius) AS degrees,
           max(relative_humidity) - min(relative_humidity) AS points
    FROM shown GROUP BY ALL
), widths AS (
    SELECT range_name,
           (SELECT arg_min(name, length::INTERVAL) FROM steps WHERE epoch(length::INTERVAL) * 50 >= seconds) AS time_width,
           (SELECT min(width) FROM ladder WHERE width >= greatest(bins / 50, 1)) AS bin_width,
           if(degrees = 0, 1, (SELECT min(width) FROM ladder WHERE width >= degrees / 50)) AS temperature_width,
           if(points = 0, 1, (SELECT min(width) FROM ladder WHERE width >= points / 50)) AS humidity_width
    FROM spans
)
SELECT *, length::INTERVAL AS step, time_bucket(step, measured_at) AS bucket_start,
       floor(temp_bin / bin_width)::BIGINT AS bin_bar,
       floor(temperature_celsius / temperature_width)::BIGINT AS temperature_bar,
       floor(relative_humidity / humidity_width)::BIGINT AS humidity_bar
FROM shown JOIN widths USING (range_name) JOIN steps ON name = time_width
