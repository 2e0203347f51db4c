-- The stored conversations that have a readable start.
SELECT *,
    instant(conversation_start) AS start_ts,
    date_trunc('hour', start_ts) AS hour_bucket,
    start_ts::DATE AS day_bucket,
    coalesce(conversation_status = 'error', false) AS is_error
FROM silver_conversations
WHERE start_ts IS NOT NULL
