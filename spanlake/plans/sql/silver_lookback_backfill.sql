WITH last_roots AS (
    SELECT *, arrival_hour AS source_hour
    FROM spans_per_partition WHERE span_kind = 'conversation' AND arrival_hour IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trace_id ORDER BY arrival DESC, ingested_ts DESC NULLS LAST, event_id DESC) = 1
), seen AS (
    SELECT * FROM deliveries
    JOIN (SELECT DISTINCT source_hour FROM last_roots)
        ON arrival_hour BETWEEN source_hour - INTERVAL 1 HOUR AND source_hour + INTERVAL 1 HOUR
    WHERE well_formed
    QUALIFY row_number() OVER (
        PARTITION BY source_hour, event_id ORDER BY ingested_ts DESC NULLS LAST, arrival DESC) = 1
), calls AS (
    SELECT trace_id, source_hour, count(*) AS llm_call_count,
        sum(llm_usage.total_tokens)::BIGINT AS total_tokens,
        sum(llm_usage.input_tokens)::BIGINT AS input_tokens,
        sum(llm_usage.output_tokens)::BIGINT AS output_tokens,
        sum(llm_usage.cost_usd) AS total_cost_usd, max(llm_usage.model) AS model,
        count(*) FILTER (status = 'error') AS llm_error_count,
        coalesce(list(span_name ORDER BY start_ts NULLS LAST, span_id, event_id)
            FILTER (span_name IS NOT NULL), []) AS llm_steps
    FROM seen WHERE span_kind = 'llm_call' GROUP BY trace_id, source_hour
)
SELECT trace_id, agent_name, agent_version, masked_user AS user_id_hashed, customer_id,
    start_time AS conversation_start, end_time AS conversation_end, duration_ms AS conversation_duration_ms,
    status AS conversation_status, error_message AS conversation_error,
    calls.* EXCLUDE (trace_id, source_hour), source_hour
FROM last_roots LEFT JOIN calls USING (trace_id, source_hour)
