-- What the message for each hub poll says; its JSON layout is left open.
-- uses: poll_texts
SELECT poll_id, sensor_id, if(has_body, arrived_at, NULL) AS measured_at, temperature_text, humidity_text,
       'Sensor' AS message_key
FROM poll_texts WHERE source = 'hub'
