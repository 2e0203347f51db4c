-- The calls that the latency model scores, with their split.
SELECT event_id, if(start_ts < '2026-06-01', 'train', 'test') AS split, duration_ms FROM spans
WHERE span_kind = 'llm_call' AND status = 'ok' AND start_ts IS NOT NULL AND duration_ms > 0
    AND llm_usage.input_tokens >= 0 AND llm_usage.output_tokens >= 0
