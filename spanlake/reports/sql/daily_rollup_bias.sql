WITH truth AS (
    SELECT agent_name, customer_id, day_bucket, count(DISTINCT user_id_hashed) AS users,
        quantile_disc(conversation_duration_ms, 0.95)::BIGINT AS p95
    FROM started GROUP BY ALL
)
SELECT truth.agent_name, truth.customer_id, day_bucket, count(*) AS active_hours, users AS unique_users,
    sum(hourly.unique_users)::BIGINT AS unique_users_sum_of_hourly, p95 AS latency_p95_ms,
    quantile_disc(hourly.latency_p95_ms, 0.95) AS latency_p95_of_hourly_ms
FROM truth JOIN hourly_gold hourly ON truth.agent_name = hourly.agent_name
    AND truth.customer_id IS NOT DISTINCT FROM hourly.customer_id AND day_bucket = hour_bucket::DATE
GROUP BY 1, 2, 3, users, p95
