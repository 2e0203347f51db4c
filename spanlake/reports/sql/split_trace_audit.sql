SELECT trace_id, root.arrival_hour AS root_hour, count(*) AS llm_calls,
    count(*) FILTER (span.arrival <> root.arrival) AS calls_elsewhere,
    count(*) FILTER (abs(date_diff('hour', span.arrival_hour, root.arrival_hour)) > 1) AS calls_beyond_lookback,
    coalesce(sum(span.llm_usage.total_tokens) FILTER (span.arrival <> root.arrival), 0)::BIGINT AS tokens_elsewhere,
    coalesce(sum(span.llm_usage.cost_usd) FILTER (span.arrival <> root.arrival), 0) AS cost_elsewhere_usd
FROM chosen_roots root JOIN spans span USING (trace_id)
WHERE span.span_kind = 'llm_call'
GROUP BY 1, 2
HAVING calls_elsewhere > 0
