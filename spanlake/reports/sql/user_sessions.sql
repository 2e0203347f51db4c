WITH marked AS (
    SELECT *, coalesce(start_ts > lag(start_ts) OVER (
        PARTITION BY customer_id, user_id_hashed ORDER BY start_ts, trace_id) + INTERVAL 30 MINUTE, true) AS opens
    FROM started WHERE user_id_hashed IS NOT NULL
)
SELECT customer_id, user_id_hashed, min(start_ts) AS session_start, max(start_ts) AS last_start,
    count(*) AS conversations, count(DISTINCT agent_name) AS agents, coalesce(sum(total_cost_usd), 0) AS cost_usd,
    coalesce(last(conversation_status ORDER BY start_ts, trace_id) IN ('error', 'timeout'), false) AS ended_in_failure
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id, user_id_hashed ORDER BY start_ts, trace_id) AS visit
    FROM marked
)
GROUP BY customer_id, user_id_hashed, visit
