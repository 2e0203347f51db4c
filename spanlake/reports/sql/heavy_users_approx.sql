SELECT agent_name, user_id_hashed, count(*) AS estimated_conversations,
    (sum(count(*)) OVER (PARTITION BY agent_name))::BIGINT AS agent_conversations
FROM silver_conversations
WHERE user_id_hashed IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_conversations * 100 >= agent_conversations
