WITH marked AS (
    SELECT *, span_kind = 'conversation' AS is_root, span_kind = 'llm_call' AS is_call,
        coalesce(start_ts > lag(start_ts) OVER (PARTITION BY trace_id ORDER BY start_ts) + INTERVAL 30 MINUTE, true)
            AS opens
    FROM live_spans
)
SELECT trace_id, min(start_ts) AS session_start, max(start_ts) AS last_start, count(*) AS spans,
    bool_or(is_root) AS has_root,
    last(agent_name ORDER BY start_ts, event_id) FILTER (is_root) AS agent_name,
    last(customer_id ORDER BY start_ts, event_id) FILTER (is_root) AS customer_id,
    last(status ORDER BY start_ts, event_id) FILTER (is_root) AS conversation_status,
    count(*) FILTER (is_call) AS llm_call_count, count(*) FILTER (is_call AND status = 'error') AS llm_error_count,
    (sum(llm_usage.total_tokens) FILTER (is_call))::BIGINT AS total_tokens,
    sum(llm_usage.cost_usd) FILTER (is_call) AS total_cost_usd
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY trace_id ORDER BY start_ts) AS session FROM marked)
GROUP BY trace_id, session
