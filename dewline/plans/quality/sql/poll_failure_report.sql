-- uses: poll_texts, decoded_records
WITH judged AS (
    SELECT polls.source, polls.sensor_id, arrived_at::DATE AS poll_date,
           CASE WHEN regexp_full_match(coalesce(response_text, ''), '\s*') THEN 'no_reply'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN accepted THEN 'succeeded'
                WHEN json_type(document, '$.statusCode') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND TRY_CAST(json_extract_string(document, '$.statusCode') AS DOUBLE) <> 100 THEN 'refused'
                ELSE 'no_values' END AS outcome
    FROM poll_texts AS polls JOIN decoded_records ON decoded_records.source = polls.source AND source_id = poll_id
)
SELECT source, sensor_id, poll_date, count(*) AS poll_count, count(*) FILTER (outcome = 'no_reply') AS no_reply,
       count(*) FILTER (outcome = 'unreadable') AS unreadable, count(*) FILTER (outcome = 'succeeded') AS succeeded,
       count(*) FILTER (outcome = 'refused') AS refused, count(*) FILTER (outcome = 'no_values') AS no_values
FROM judged GROUP BY ALL
