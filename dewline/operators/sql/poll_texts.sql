-- The envelope of every cloud and hub reply, with the values as text.
SELECT source, poll_id, sensor_id, make_timestamp(epoch_us(polled_at)) AS arrived_at, response_text,
       CASE WHEN json_valid(response_text) THEN response_text END AS document,
       coalesce(json_type(document, '$.body') = 'OBJECT', false) AS has_body,
       json_extract_string(document, '$.body.temperature') AS temperature_text,
       json_extract_string(document, '$.body.humidity') AS humidity_text
FROM (SELECT 'api' AS source, * FROM api_polls UNION ALL SELECT 'hub', * FROM hub_polls)
