SELECT agent_name, customer_id, hour_bucket::DATE AS day_bucket,
    sum(conversations)::BIGINT AS conversations, sum(error_count)::BIGINT AS error_count,
    round(sum(error_count) * 10000 / sum(conversations)) / 100 AS error_rate_pct,
    sum(total_tokens)::BIGINT AS total_tokens, sum(total_cost_usd) AS total_cost_usd,
    sum(unique_users)::BIGINT AS unique_users_sum_of_hourly,
    quantile_disc(latency_p95_ms, 0.95) AS latency_p95_ms_day
FROM hourly_gold
GROUP BY 1, 2, 3
