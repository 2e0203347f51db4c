WITH days AS (
    SELECT customer_id, day_bucket, sum(total_cost_usd) AS cost_usd,
        first(trace_id ORDER BY total_cost_usd DESC, trace_id) AS top_trace_id,
        first(agent_name ORDER BY total_cost_usd DESC, trace_id) AS top_agent_name
    FROM started WHERE total_cost_usd > 0 GROUP BY 1, 2
)
SELECT customer_id, day_bucket, cost_usd, median(cost_usd) OVER week AS baseline_usd,
    cost_usd / baseline_usd AS ratio, top_trace_id, top_agent_name
FROM days
WINDOW week AS (PARTITION BY customer_id ORDER BY day_bucket
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER week >= 3 AND cost_usd > 3 * baseline_usd
