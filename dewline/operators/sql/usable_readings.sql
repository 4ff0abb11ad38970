-- The readings with a time and finite values.
-- uses: utc_readings
SELECT *, measured_at::DATE AS reading_date, date_trunc('second', measured_at) AS whole_second,
       floor(temperature_celsius)::INT AS temp_bin
FROM utc_readings
WHERE measured_at IS NOT NULL AND finite
