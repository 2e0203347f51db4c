WITH fates AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received,
        CASE WHEN outcome <> 'accepted' THEN outcome
            WHEN fits THEN 'delivered'
            WHEN others_fit AND json_type(doc, '$.duration_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                AND isfinite(try_cast(doc ->> 'duration_ms' AS DOUBLE)) THEN 'redriven'
            ELSE 'conversion_failed' END AS fate
    FROM validated_requests
)
SELECT request_id, fate, doc ->> 'event_id' AS event_id, doc ->> 'trace_id' AS trace_id,
    try_cast(doc ->> 'duration_ms' AS DOUBLE) AS duration_ms,
    try_cast(doc ->> '$.llm_usage.total_tokens' AS INT) AS total_tokens,
    year(received)::INT AS year, month(received)::INT AS month, day(received)::INT AS day, hour(received)::INT AS hour
FROM fates WHERE fate IN ('delivered', 'redriven')
UNION ALL BY NAME
SELECT request_id, fate FROM fates WHERE fate NOT IN ('delivered', 'redriven')
