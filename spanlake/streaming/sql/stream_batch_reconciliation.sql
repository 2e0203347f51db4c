WITH sides AS (
    SELECT is_live, agent_name, customer_id, date_trunc('hour', start_ts) AS hour_bucket,
        count(*) FILTER (span_kind = 'conversation') AS roots,
        count(*) FILTER (span_kind = 'conversation' AND status = 'error') AS errors,
        coalesce(sum(llm_usage.total_tokens) FILTER (span_kind = 'llm_call'), 0)::BIGINT AS tokens
    FROM (SELECT true AS is_live, * FROM live_spans UNION ALL SELECT false, * FROM spans WHERE start_ts IS NOT NULL)
    GROUP BY 1, 2, 3, 4
)
SELECT agent_name, customer_id, hour_bucket,
    max(roots) FILTER (is_live) AS stream_roots, max(roots) FILTER (NOT is_live) AS batch_roots,
    max(errors) FILTER (is_live) AS stream_errors, max(errors) FILTER (NOT is_live) AS batch_errors,
    max(tokens) FILTER (is_live) AS stream_tokens, max(tokens) FILTER (NOT is_live) AS batch_tokens,
    CASE WHEN stream_roots IS NULL THEN 'batch_only' WHEN batch_roots IS NULL THEN 'stream_only'
        WHEN count(DISTINCT [roots, errors, tokens]) = 1 THEN 'equal' ELSE 'differs' END AS verdict
FROM sides
GROUP BY 1, 2, 3
