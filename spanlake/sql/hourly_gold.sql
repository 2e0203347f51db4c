-- Hourly Gold over the stored conversations.
SELECT agent_name, customer_id, hour_bucket, count(*) AS conversations,
    count(*) FILTER (conversation_status = 'error') AS error_count,
    round(error_count * 10000 / count(*)) / 100 AS error_rate_pct,
    sum(total_tokens)::BIGINT AS total_tokens, sum(input_tokens)::BIGINT AS input_tokens,
    sum(output_tokens)::BIGINT AS output_tokens, sum(total_cost_usd) AS total_cost_usd,
    count(DISTINCT user_id_hashed) AS unique_users,
    quantile_disc(conversation_duration_ms, 0.50)::BIGINT AS latency_p50_ms,
    quantile_disc(conversation_duration_ms, 0.95)::BIGINT AS latency_p95_ms,
    quantile_disc(conversation_duration_ms, 0.99)::BIGINT AS latency_p99_ms,
    avg(llm_call_count) AS avg_llm_calls_per_conversation
FROM started
GROUP BY agent_name, customer_id, hour_bucket
