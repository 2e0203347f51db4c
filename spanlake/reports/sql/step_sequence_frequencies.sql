WITH paths AS (
    SELECT *, list_filter(coalesce(llm_steps, []), lambda step: step IS NOT NULL) AS steps FROM silver_conversations
), reduced AS (
    SELECT *, list_filter(steps, lambda step, place: place = 1 OR step <> steps[place - 1]) AS folded FROM paths
)
SELECT agent_name, coalesce(array_to_string(folded, '>'), '') AS step_path, count(*) AS conversations,
    count(*) FILTER (conversation_status = 'error') AS error_count,
    count(*) FILTER (len(folded) < len(steps)) AS with_repeats, avg(coalesce(total_cost_usd, 0)) AS avg_cost_usd,
    count(*) / sum(count(*)) OVER (PARTITION BY agent_name) AS share_of_agent
FROM reduced
GROUP BY 1, 2
