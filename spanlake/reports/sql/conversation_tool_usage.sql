SELECT trace_id, root.agent_name,
    count(*) FILTER (span.span_kind = 'llm_call') AS llm_call_count,
    count(*) FILTER (span.span_kind = 'tool_call') AS tool_call_count,
    count(*) FILTER (span.span_kind = 'agent_run') AS agent_run_count,
    count(*) FILTER (span.span_kind = 'tool_call' AND span.status = 'error') AS tool_error_count,
    count(*) FILTER (span.span_kind = 'tool_call' AND span.status = 'timeout') AS tool_timeout_count,
    coalesce(sum(span.duration_ms) FILTER (span.span_kind = 'tool_call'), 0)::BIGINT AS tool_duration_ms,
    coalesce(list_sort(list_distinct(list(span.span_name) FILTER (span.span_kind = 'tool_call'))), []) AS tools
FROM chosen_roots root JOIN spans span USING (trace_id)
GROUP BY 1, 2
