-- uses: message_texts, parse_messages
SELECT message_id, sensor_id, make_timestamp(epoch_us(sent_at)) AS sent_at,
       CASE WHEN regexp_full_match(coalesce(message_value, ''), '\s*') THEN 'empty'
            WHEN NOT is_object THEN 'not_json_object'
            WHEN temperature_text IS NULL OR humidity_text IS NULL THEN 'missing_value'
            ELSE 'bad_number' END AS reason,
       message_value
FROM message_texts ANTI JOIN parse_messages USING (message_id)
