-- Exact hourly Gold over the conversations that were processed within a day.
SELECT agent_name, customer_id, hour_bucket, count(*) AS conversations, count_if(is_error) AS error_count,
    round(error_count * 10000 / count(*)) / 100 AS error_rate_pct, sum(total_tokens) AS total_tokens,
    sum(input_tokens) AS input_tokens, sum(output_tokens) AS output_tokens,
    sum(total_cost_usd) AS total_cost_usd, count(DISTINCT user_id_hashed) AS unique_users,
    quantile_disc(conversation_duration_ms, 0.50) AS latency_p50_ms,
    quantile_disc(conversation_duration_ms, 0.95) AS latency_p95_ms,
    quantile_disc(conversation_duration_ms, 0.99) AS latency_p99_ms,
    avg(llm_call_count) AS avg_llm_calls_per_conversation
FROM started WHERE start_ts BETWEEN processed_at - INTERVAL 24 HOUR AND processed_at
GROUP BY agent_name, customer_id, hour_bucket
