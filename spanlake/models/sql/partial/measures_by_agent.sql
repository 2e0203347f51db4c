-- The durations and tokens from which each agent's pattern is learnt.
SELECT agent_name, list(trace_id ORDER BY trace_id) AS traces,
    list([conversation_duration_ms, input_tokens, output_tokens] ORDER BY trace_id) AS measures
FROM silver_conversations WHERE conversation_duration_ms >= 0 AND input_tokens >= 0 AND output_tokens >= 0
GROUP BY ALL
