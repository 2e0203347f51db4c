WITH days AS (
    SELECT agent_name, customer_id, day_bucket, count(*) AS held, coalesce(sum(total_cost_usd), 0) AS cost,
        sum(is_error::INT) AS errors
    FROM started GROUP BY ALL
)
SELECT today.agent_name, today.customer_id, today.day_bucket, today.held AS conversations, today.cost AS cost_usd,
    coalesce(max(past.held) FILTER (past.day_bucket = today.day_bucket - 1), 0) AS conversations_day_before,
    coalesce(max(past.held) FILTER (past.day_bucket = today.day_bucket - 7), 0) AS conversations_week_before,
    sum(past.cost) FILTER (past.day_bucket > today.day_bucket - 7) AS cost_7d_usd,
    sum(past.errors) FILTER (past.day_bucket > today.day_bucket - 7)
        / sum(past.held) FILTER (past.day_bucket > today.day_bucket - 7) AS error_rate_7d,
    sum(past.cost) FILTER (past.day_bucket >= date_trunc('month', today.day_bucket)) AS cost_month_to_date_usd
FROM days today JOIN days past ON today.agent_name = past.agent_name
    AND today.customer_id IS NOT DISTINCT FROM past.customer_id AND past.day_bucket <= today.day_bucket
GROUP BY 1, 2, 3, 4, 5
