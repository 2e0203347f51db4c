SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY total_cost_usd DESC, trace_id))::INT AS cost_rank,
    trace_id, agent_name, llm_call_count, total_cost_usd,
    total_cost_usd / sum(total_cost_usd) OVER (PARTITION BY customer_id) AS share_of_tenant
FROM silver_conversations
WHERE total_cost_usd > 0
QUALIFY cost_rank <= 10
