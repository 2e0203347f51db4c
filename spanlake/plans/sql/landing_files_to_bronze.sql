SELECT doc ->> 'event_id' AS event_id, doc ->> 'trace_id' AS trace_id,
    doc ->> 'span_id' AS span_id, doc ->> 'parent_span_id' AS parent_span_id,
    doc ->> 'agent_name' AS agent_name, doc ->> 'agent_version' AS agent_version,
    doc ->> 'span_kind' AS span_kind, doc ->> 'span_name' AS span_name,
    doc ->> 'start_time' AS start_time, doc ->> 'end_time' AS end_time,
    try_cast(doc ->> 'duration_ms' AS INT) AS duration_ms,
    doc ->> 'status' AS status, doc ->> 'error_message' AS error_message,
    try_cast(doc ->> '$.llm_usage.input_tokens' AS INT) AS input_tokens,
    try_cast(doc ->> '$.llm_usage.output_tokens' AS INT) AS output_tokens,
    try_cast(doc ->> '$.llm_usage.total_tokens' AS INT) AS total_tokens,
    try_cast(doc ->> '$.llm_usage.cost_usd' AS DOUBLE) AS cost_usd, doc ->> '$.llm_usage.model' AS model,
    doc ->> '$.input_payload.system' AS system, doc ->> '$.input_payload.user_message' AS user_message,
    doc ->> '$.output_payload.response_preview' AS response_preview,
    doc ->> 'user_id_hashed' AS user_id_hashed, doc ->> 'customer_id' AS customer_id,
    doc ->> 'sdk_version' AS sdk_version, doc ->> 'ingested_at' AS ingested_at,
    year, month, day, hour
FROM landed_lines
