SELECT trace_id, CASE WHEN roots = 0 THEN 'no_root' ELSE 'many_roots' END AS problem,
    traces.* EXCLUDE (trace_id), event_id AS chosen_event_id
FROM (
    SELECT trace_id, count(*) FILTER (span_kind = 'conversation') AS roots, count(*) AS spans,
        count(*) FILTER (span_kind = 'llm_call') AS llm_calls,
        (sum(llm_usage.total_tokens) FILTER (span_kind = 'llm_call'))::BIGINT AS total_tokens,
        sum(llm_usage.cost_usd) FILTER (span_kind = 'llm_call') AS cost_usd
    FROM spans GROUP BY trace_id
) traces LEFT JOIN chosen_roots USING (trace_id)
WHERE roots <> 1
