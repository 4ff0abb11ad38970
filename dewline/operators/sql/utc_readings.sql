-- All readings with zoneless UTC times.
-- DuckDB drops a bare range check that Parquet statistics seem to prove, although they ignore NaN.
SELECT sensor_id, make_timestamp(epoch_us(measured_at)) AS measured_at, temperature_celsius, relative_humidity,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at,
       isfinite(temperature_celsius) AND abs(temperature_celsius) < 1e9
           AND isfinite(relative_humidity) AND abs(relative_humidity) < 1e9 AS finite
FROM readings
