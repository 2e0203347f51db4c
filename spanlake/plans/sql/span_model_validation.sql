SELECT event_id, trace_id, span_id, concat_ws(',',
    CASE WHEN trace_id IS NULL THEN 'missing_trace_id' END,
    CASE WHEN agent_name IS NULL THEN 'missing_agent_name' END,
    CASE WHEN span_kind IS NULL THEN 'missing_span_kind' END,
    CASE WHEN span_name IS NULL THEN 'missing_span_name' END,
    CASE WHEN start_time IS NULL THEN 'missing_start_time' END,
    CASE WHEN llm_usage IS NOT NULL AND llm_usage.model IS NULL THEN 'missing_model' END,
    CASE WHEN span_kind NOT IN ('llm_call', 'tool_call', 'conversation', 'agent_run') THEN 'bad_span_kind' END,
    CASE WHEN status NOT IN ('ok', 'error', 'timeout') THEN 'bad_status' END,
    CASE WHEN start_time IS NOT NULL AND start_ts IS NULL THEN 'bad_start_time' END,
    CASE WHEN end_time IS NOT NULL AND end_ts IS NULL THEN 'bad_end_time' END,
    CASE WHEN ingested_at IS NOT NULL AND ingested_ts IS NULL THEN 'bad_ingested_at' END) AS violations
FROM deliveries
WHERE violations <> ''
