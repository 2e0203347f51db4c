WITH hours AS (
    SELECT agent_name, customer_id, date_trunc('hour', instant(conversation_start)) AS hour_bucket,
        count(*) AS conversations, count(*) FILTER (conversation_status = 'error') AS error_count,
        sum(total_tokens) AS total_tokens, sum(total_cost_usd) AS total_cost_usd,
        count(DISTINCT user_id_hashed) AS unique_users,
        quantile_disc(conversation_duration_ms, 0.95)::BIGINT AS latency_p95_ms
    FROM merged_conversations WHERE hour_bucket IS NOT NULL GROUP BY 1, 2, 3
)
SELECT agent_name, customer_id, hour_bucket::DATE AS day_bucket,
    sum(conversations)::BIGINT AS conversations, sum(error_count)::BIGINT AS error_count,
    round(sum(error_count) * 10000 / sum(conversations)) / 100 AS error_rate_pct,
    sum(total_tokens)::BIGINT AS total_tokens, sum(total_cost_usd) AS total_cost_usd,
    sum(unique_users)::BIGINT AS unique_users_sum_of_hourly,
    quantile_disc(latency_p95_ms, 0.95) AS latency_p95_ms_day
FROM hours
GROUP BY 1, 2, 3
