SELECT grouping(agent_name, customer_id, day_bucket)::INT AS rolled_up, agent_name, customer_id, day_bucket,
    count(*) AS conversations, count(*) FILTER (is_error) AS error_count, sum(total_tokens)::BIGINT AS total_tokens,
    sum(total_cost_usd) AS total_cost_usd, count(DISTINCT user_id_hashed) AS unique_users
FROM started
GROUP BY CUBE (agent_name, customer_id, day_bucket)
HAVING count(*) > 0
