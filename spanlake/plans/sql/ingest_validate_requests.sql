SELECT request_id, outcome,
    CASE outcome WHEN 'accepted' THEN 202 WHEN 'ingestion_failed' THEN 503 ELSE 400 END AS status_code,
    CASE WHEN outcome = 'invalid_event' THEN array_to_string(absent, ',') END AS missing_fields,
    CASE WHEN outcome = 'accepted' THEN doc ->> 'event_id' END AS event_id
FROM validated_requests
