SELECT agent_name, hour_bucket, count(*) AS conversations,
    round(sum(is_error::INT) * 10000 / count(*)) / 100 AS error_rate_pct,
    count(DISTINCT user_id_hashed) AS unique_users,
    quantile_disc(conversation_duration_ms, 0.50)::BIGINT AS latency_p50_ms,
    quantile_disc(conversation_duration_ms, 0.95)::BIGINT AS latency_p95_ms,
    quantile_disc(conversation_duration_ms, 0.99)::BIGINT AS latency_p99_ms,
    sum(total_cost_usd) AS total_cost_usd, sum(total_cost_usd) / count(*) AS cost_per_conversation_usd
FROM started
GROUP BY 1, 2
