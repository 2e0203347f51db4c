WITH breached AS (
    SELECT agent_name, hour_bucket, quantile_disc(conversation_duration_ms, 0.95)::BIGINT AS p95,
        count(conversation_duration_ms) AS timed, count(*) FILTER (conversation_duration_ms > 10000) AS slow
    FROM started GROUP BY 1, 2 HAVING p95 > 10000
)
SELECT agent_name, min(hour_bucket) AS first_hour, max(hour_bucket) AS last_hour, count(*) AS hours,
    max(p95) AS worst_p95_ms, sum(timed)::BIGINT AS conversations, sum(slow)::BIGINT AS slow_conversations
FROM (
    SELECT *, hour_bucket - to_hours(row_number() OVER (PARTITION BY agent_name ORDER BY hour_bucket)) AS run
    FROM breached
)
GROUP BY agent_name, run
