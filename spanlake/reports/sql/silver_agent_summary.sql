SELECT agent_name, count(*) AS conversations, sum(total_tokens)::BIGINT AS tokens_sum,
    round(avg(conversation_duration_ms)) AS avg_duration_ms, sum(llm_error_count)::BIGINT AS llm_errors
FROM silver_conversations
GROUP BY ALL
