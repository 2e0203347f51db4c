-- The conversations of all Bronze spans.
SELECT trace_id, agent_name, agent_version, masked_user AS user_id_hashed, customer_id,
    start_time AS conversation_start, end_time AS conversation_end, duration_ms AS conversation_duration_ms,
    status AS conversation_status, error_message AS conversation_error, calls.* EXCLUDE (trace_id)
FROM chosen_roots
LEFT JOIN (
    SELECT trace_id, count(*) AS llm_call_count,
        sum(llm_usage.total_tokens)::BIGINT AS total_tokens,
        sum(llm_usage.input_tokens)::BIGINT AS input_tokens,
        sum(llm_usage.output_tokens)::BIGINT AS output_tokens,
        sum(llm_usage.cost_usd) AS total_cost_usd, max(llm_usage.model) AS model,
        count(*) FILTER (status = 'error') AS llm_error_count,
        coalesce(list(span_name ORDER BY start_ts NULLS LAST, span_id, event_id)
            FILTER (span_name IS NOT NULL), []) AS llm_steps
    FROM spans WHERE span_kind = 'llm_call' GROUP BY trace_id
) calls USING (trace_id)
