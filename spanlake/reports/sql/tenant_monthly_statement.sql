SELECT *, sum(cost_usd) OVER (PARTITION BY customer_id, month_start) AS tenant_cost_usd,
    cost_usd / nullif(tenant_cost_usd, 0) AS share
FROM (
    SELECT customer_id, date_trunc('month', instant(conversation_start))::DATE AS month_start, agent_name,
        count(*) AS conversations, coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
        coalesce(sum(total_cost_usd), 0) AS cost_usd,
        coalesce(sum(total_cost_usd) FILTER (conversation_status IN ('error', 'timeout')), 0) AS failed_cost_usd
    FROM merged_conversations WHERE month_start IS NOT NULL GROUP BY 1, 2, 3
)
