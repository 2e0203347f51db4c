SELECT agent_name, span_kind, span_name, count(*) AS calls, count(*) FILTER (failed) AS failed_calls,
    count(timed) AS timed_calls, quantile_disc(timed, 0.50) AS p50_ms, quantile_disc(timed, 0.95) AS p95_ms,
    quantile_disc(timed, 0.99) AS p99_ms, max(timed) AS max_ms
FROM (SELECT *, CASE WHEN duration_ms >= 0 THEN duration_ms::BIGINT END AS timed FROM spans)
WHERE span_kind IN ('llm_call', 'tool_call')
GROUP BY 1, 2, 3
