-- uses: utc_readings, sun_calendar
SELECT reading_date, sunrise_minute, sunset_minute, sunset_minute - sunrise_minute AS daylight_minutes
FROM sun_calendar SEMI JOIN utc_readings ON reading_date = measured_at::DATE
