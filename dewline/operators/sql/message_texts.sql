-- The three members of every topic message, as text.
SELECT *, CASE WHEN json_valid(message_value) THEN message_value END AS document,
       coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       json_extract_string(document, '$.Timestamp') AS timestamp_text,
       json_extract_string(document, '$.Temperature_Celsius') AS temperature_text,
       json_extract_string(document, '$.Relative_Humidity') AS humidity_text
FROM topic_messages
