SELECT agent_name, instant(conversation_start)::DATE AS day_bucket, count(*) AS conversations,
    count(*) FILTER (conversation_status = 'ok') AS ok_count,
    count(*) FILTER (conversation_status = 'error') AS error_count,
    count(*) FILTER (conversation_status = 'timeout') AS timeout_count,
    count(*) - ok_count - error_count - timeout_count AS other_count,
    count(*) FILTER (conversation_status = 'ok' AND llm_error_count > 0) AS recovered_count,
    count(*) FILTER (coalesce(llm_call_count, 0) = 0) AS without_llm_calls,
    avg(coalesce(llm_call_count, 0)) AS avg_llm_calls
FROM silver_conversations
GROUP BY 1, 2
