-- Time and values of every message, history line and poll, each null where it is unreadable.
-- uses: message_texts, line_texts, poll_texts
WITH texts AS (
    SELECT 'topic' AS source, message_id AS source_id, sensor_id, NULL::TIMESTAMP AS known_time,
           timestamp_text, temperature_text, humidity_text
    FROM message_texts
    UNION ALL
    SELECT 'history', line_id, sensor_id, local_time, timestamp_text, temperature_text, humidity_text FROM line_texts
    UNION ALL
    SELECT source, poll_id, sensor_id, if(has_body, arrived_at, NULL), NULL, temperature_text, humidity_text
    FROM poll_texts
), matched AS (
    SELECT *,
           regexp_extract(timestamp_text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$',
               ['date', 'minute', 'second', 'zone']) AS iso,
           [TRY_CAST(regexp_extract(text, '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))\s*$', 1)
                     AS DOUBLE) FOR text IN [temperature_text, humidity_text]] AS numbers
    FROM texts
)
SELECT source, source_id, sensor_id,
       coalesce(known_time, make_timestamp(epoch_us(TRY_CAST(
           iso.date || ' ' || coalesce(nullif(iso.minute, ''), '00:00') || coalesce(nullif(iso.second[:10], ''), ':00')
           || coalesce(nullif(iso.zone, ''), 'Z') AS TIMESTAMPTZ)))) AS measured_at,
       numbers[1] AS temperature_celsius, numbers[2] AS relative_humidity,
       numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL AS accepted,
       abs(numbers[1]) < 1e9 AND abs(numbers[2]) < 1e9 AS finite,
       coalesce(measured_at IS NOT NULL AND finite, false) AS usable
FROM matched
