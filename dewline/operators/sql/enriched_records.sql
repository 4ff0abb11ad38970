-- The accepted records of every feed, and the typed archive, enriched and in the stored types.
-- uses: decoded_records, utc_readings, date_labels
WITH records AS (
    SELECT * FROM decoded_records WHERE accepted
    UNION ALL BY NAME
    SELECT 'archive' AS source, * FROM utc_readings
)
SELECT source, finite, usable, source_id, sensor_id, date_trunc('second', records.measured_at) AS measured_at,
       coalesce(TRY_CAST(records.temperature_celsius AS FLOAT), sign(records.temperature_celsius) * 'inf'::FLOAT)
           AS temperature_celsius,
       coalesce(TRY_CAST(relative_humidity AS FLOAT), sign(relative_humidity) * 'inf'::FLOAT) AS relative_humidity,
       TRY_CAST(floor(records.temperature_celsius) AS INT) AS temp_bin, year, month, day,
       coalesce(season, 'Inverno') AS season,
       CASE date_trunc('second', records.measured_at) BETWEEN first_light AND last_light
           WHEN true THEN 'giorno' WHEN false THEN 'notte' ELSE 'unknown' END AS day_night
FROM records LEFT JOIN date_labels ON reading_date = records.measured_at::DATE
