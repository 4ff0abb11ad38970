-- uses: winning_readings
WITH compared AS (
    SELECT *, round(temperature_celsius - lag(temperature_celsius) OVER w, 2) AS over_previous,
           round(temperature_celsius - lead(temperature_celsius) OVER w, 2) AS over_next,
           lag(measured_at) OVER w >= measured_at - INTERVAL 2 HOUR
               AND lead(measured_at) OVER w <= measured_at + INTERVAL 2 HOUR AS enclosed,
           row_number() OVER w - row_number() OVER (PARTITION BY sensor_id, temperature_celsius, relative_humidity
                                                    ORDER BY measured_at) AS run
    FROM winning_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY measured_at)
)
SELECT sensor_id, measured_at, temperature_celsius, relative_humidity,
       relative_humidity <= 0 OR relative_humidity > 100 AS bad_humidity,
       coalesce(enclosed AND (over_previous > 5 AND over_next > 5 OR over_previous < -5 AND over_next < -5), false) AS spike,
       count(*) OVER (PARTITION BY sensor_id, temperature_celsius, relative_humidity, run) >= 12 AS frozen
FROM compared QUALIFY bad_humidity OR spike OR frozen
