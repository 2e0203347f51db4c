WITH compared AS (
    SELECT built.trace_id, kept.trace_id IS NULL AS is_new,
        concat_ws(',',
            CASE WHEN built.agent_name IS DISTINCT FROM kept.agent_name THEN 'agent_name' END,
            CASE WHEN built.agent_version IS DISTINCT FROM kept.agent_version THEN 'agent_version' END,
            CASE WHEN built.user_id_hashed IS DISTINCT FROM kept.user_id_hashed THEN 'user_id_hashed' END,
            CASE WHEN built.customer_id IS DISTINCT FROM kept.customer_id THEN 'customer_id' END,
            CASE WHEN built.conversation_start IS DISTINCT FROM kept.conversation_start
                THEN 'conversation_start' END,
            CASE WHEN built.conversation_end IS DISTINCT FROM kept.conversation_end THEN 'conversation_end' END,
            CASE WHEN built.conversation_duration_ms IS DISTINCT FROM kept.conversation_duration_ms
                THEN 'conversation_duration_ms' END,
            CASE WHEN built.conversation_status IS DISTINCT FROM kept.conversation_status
                THEN 'conversation_status' END,
            CASE WHEN built.conversation_error IS DISTINCT FROM kept.conversation_error
                THEN 'conversation_error' END,
            CASE WHEN built.llm_call_count IS DISTINCT FROM kept.llm_call_count THEN 'llm_call_count' END,
            CASE WHEN built.total_tokens IS DISTINCT FROM kept.total_tokens THEN 'total_tokens' END,
            CASE WHEN built.input_tokens IS DISTINCT FROM kept.input_tokens THEN 'input_tokens' END,
            CASE WHEN built.output_tokens IS DISTINCT FROM kept.output_tokens THEN 'output_tokens' END,
            CASE WHEN built.total_cost_usd IS DISTINCT FROM kept.total_cost_usd
                AND coalesce(abs(built.total_cost_usd - kept.total_cost_usd) > 1e-9, true) THEN 'total_cost_usd' END,
            CASE WHEN built.model IS DISTINCT FROM kept.model THEN 'model' END,
            CASE WHEN built.llm_error_count IS DISTINCT FROM kept.llm_error_count THEN 'llm_error_count' END,
            CASE WHEN built.llm_steps IS DISTINCT FROM kept.llm_steps THEN 'llm_steps' END) AS differing,
        coalesce(built.total_tokens, 0) - coalesce(kept.total_tokens, 0) AS token_delta,
        coalesce(built.total_cost_usd, 0) - coalesce(kept.total_cost_usd, 0) AS cost_delta_usd
    FROM built_conversations built LEFT JOIN silver_conversations kept ON built.trace_id = kept.trace_id
)
SELECT trace_id,
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action,
    CASE WHEN action = 'update' THEN differing END AS changed_columns,
    token_delta, cost_delta_usd
FROM compared
