-- Per date: its parts, its season, and the first and last whole second of daylight.
-- uses: sun_calendar
SELECT reading_date, year(reading_date)::INT AS year, month(reading_date)::INT AS month,
       day(reading_date)::INT AS day, season,
       reading_date + to_seconds(ceil(sunrise_minute * 60)::BIGINT) AS first_light,
       reading_date + to_seconds(floor(sunset_minute * 60)::BIGINT) AS last_light
FROM sun_calendar
