SELECT event_id, trace_id, span_id, parent_span_id, agent_name, agent_version, span_kind, span_name,
    start_ts, end_ts, ingested_ts, duration_ms, status, error_message, llm_usage.*,
    masked_user AS user_id_hashed, customer_id, sdk_version
FROM spans
