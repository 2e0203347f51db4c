SELECT *, coalesce(error_z > 3 OR latency_z > 3, false) AS is_anomaly
FROM (
    SELECT *,
        CASE WHEN count(error_rate) OVER baseline >= 6 AND count(DISTINCT error_rate) OVER baseline > 1
            THEN round((error_rate - avg(error_rate) OVER baseline) / stddev(error_rate) OVER baseline, 6)
        END AS error_z,
        CASE WHEN count(latency_p95_ms) OVER baseline >= 6 AND count(DISTINCT latency_p95_ms) OVER baseline > 1
            THEN round((latency_p95_ms - avg(latency_p95_ms) OVER baseline) / stddev(latency_p95_ms) OVER baseline, 6)
        END AS latency_z
    FROM (
        SELECT agent_name, hour_bucket, count(*) AS conversations, sum(is_error::INT) / count(*) AS error_rate,
            quantile_disc(conversation_duration_ms, 0.95)::BIGINT AS latency_p95_ms
        FROM started GROUP BY 1, 2
    )
    WINDOW baseline AS (PARTITION BY agent_name ORDER BY hour_bucket
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
