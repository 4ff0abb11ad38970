-- uses: utc_readings, sun_calendar
WITH located AS (
    SELECT sensor_id, measured_at, site_id, 720 - 4 * longitude - equation_of_time AS noon,
           epoch(date_trunc('second', measured_at) - reading_date::TIMESTAMP) / 60 AS minute,
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
                THEN (cos(radians(90.833e0)) - sin(radians(latitude)) * sin(declination))
                     / (cos(radians(latitude)) * cos(declination)) END AS cosine
    FROM utc_readings LEFT JOIN sensors USING (sensor_id) LEFT JOIN sites USING (site_id)
    LEFT JOIN sun_calendar ON reading_date = measured_at::DATE
)
SELECT sensor_id, measured_at, site_id,
       CASE WHEN cosine IS NULL OR abs(cosine) > 1 THEN 'unknown'
            WHEN least(abs(minute - noon), abs(minute - 1440 - noon), abs(minute + 1440 - noon))
                 <= 4 * degrees(acos(cosine)) THEN 'giorno'
            ELSE 'notte' END AS day_night
FROM located
