-- uses: labelled_readings
WITH observed AS (
    SELECT day_night, date_trunc('hour', measured_at) AS seen_at,
           median(temperature_celsius) AS t, median(relative_humidity) AS h
    FROM labelled_readings GROUP BY ALL
), hours AS (
    SELECT day_night, unnest(generate_series(min(seen_at), max(seen_at), INTERVAL 1 HOUR)) AS bucket_start
    FROM observed GROUP BY day_night
), ranks AS (
    SELECT day_night, row_number() OVER (ORDER BY median(relative_humidity) DESC, day_night)::INT AS series_rank
    FROM labelled_readings GROUP BY day_night
), enclosed AS (
    SELECT hours.*, a.t AS t0, b.t AS t1, a.h AS h0, b.h AS h1, a.seen_at <> b.seen_at AS interpolated,
           if(a.seen_at = b.seen_at, 0, epoch(bucket_start - a.seen_at) / epoch(b.seen_at - a.seen_at)) AS progress
    FROM hours
    ASOF JOIN observed AS a ON a.day_night = hours.day_night AND bucket_start >= a.seen_at
    ASOF JOIN observed AS b ON b.day_night = hours.day_night AND bucket_start <= b.seen_at
)
SELECT bucket_start, day_night, t0 + (t1 - t0) * progress AS median_temperature,
       h0 + (h1 - h0) * progress AS median_humidity, interpolated, series_rank
FROM enclosed JOIN ranks USING (day_night)
