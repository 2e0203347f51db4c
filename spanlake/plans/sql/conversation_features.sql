WITH agent_hours AS (
    SELECT agent_name, hour_bucket + INTERVAL 1 HOUR AS hour_bucket, avg(is_error::INT) AS agent_error_rate_prev_hour
    FROM started GROUP BY 1, 2
), histories AS (
    SELECT trace_id,
        count(*) OVER last_day AS user_conversations_24h,
        coalesce(sum(is_error::INT) OVER last_day, 0)::BIGINT AS user_errors_24h,
        coalesce(sum(total_tokens) OVER last_day, 0)::BIGINT AS user_tokens_24h,
        (epoch_us(start_ts) - max(epoch_us(start_ts)) OVER earlier) / 1e6 AS seconds_since_previous
    FROM started WHERE user_id_hashed IS NOT NULL
    WINDOW last_day AS (PARTITION BY user_id_hashed ORDER BY epoch_us(start_ts)
            RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
        earlier AS (PARTITION BY user_id_hashed ORDER BY epoch_us(start_ts)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT trace_id, start_ts, histories.* EXCLUDE (trace_id), agent_error_rate_prev_hour
FROM started LEFT JOIN histories USING (trace_id) LEFT JOIN agent_hours USING (agent_name, hour_bucket)
