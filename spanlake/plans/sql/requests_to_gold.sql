WITH events AS (
    SELECT *, instant(ingested_at) AS ingested_ts FROM landed_requests
    WHERE (event_id || trace_id || span_id || agent_name || span_kind || start_time) IS NOT NULL
    -- Copies that were sent at one instant and landed in one hour go by content.
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ingested_ts DESC NULLS LAST, date_trunc('hour', received) DESC,
            trace_id DESC, agent_name DESC, user_id_hashed DESC, customer_id DESC, start_time DESC,
            duration_ms DESC, status DESC, input_tokens DESC, output_tokens DESC, total_tokens DESC, cost_usd DESC
    ) = 1
), last_roots AS (
    SELECT trace_id, agent_name, customer_id, date_trunc('hour', instant(start_time)) AS hour_bucket,
        CASE WHEN regexp_full_match(user_id_hashed, '[0-9a-f]{16}') THEN user_id_hashed
            ELSE sha256(user_id_hashed)[:16] END AS user_id_hashed,
        duration_ms AS conversation_duration_ms, status AS conversation_status
    FROM events WHERE span_kind = 'conversation'
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY ingested_ts DESC NULLS LAST, event_id DESC) = 1
), calls AS (
    SELECT trace_id, count(*) AS llm_call_count, sum(total_tokens) AS total_tokens,
        sum(input_tokens) AS input_tokens, sum(output_tokens) AS output_tokens, sum(cost_usd) AS total_cost_usd
    FROM events WHERE span_kind = 'llm_call' GROUP BY trace_id
)
SELECT agent_name, customer_id, hour_bucket, count(*) AS conversations,
    count(*) FILTER (conversation_status = 'error') AS error_count,
    round(error_count * 10000 / count(*)) / 100 AS error_rate_pct,
    sum(total_tokens)::BIGINT AS total_tokens, sum(input_tokens)::BIGINT AS input_tokens,
    sum(output_tokens)::BIGINT AS output_tokens, sum(total_cost_usd) AS total_cost_usd,
    count(DISTINCT user_id_hashed) AS unique_users,
    quantile_disc(conversation_duration_ms, 0.50)::BIGINT AS latency_p50_ms,
    quantile_disc(conversation_duration_ms, 0.95)::BIGINT AS latency_p95_ms,
    quantile_disc(conversation_duration_ms, 0.99)::BIGINT AS latency_p99_ms,
    avg(llm_call_count) AS avg_llm_calls_per_conversation
FROM last_roots LEFT JOIN calls USING (trace_id)
WHERE hour_bucket IS NOT NULL
GROUP BY agent_name, customer_id, hour_bucket
