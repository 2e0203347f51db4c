SELECT event_id, count(*) AS copies,
    count(DISTINCT json_array(trace_id, span_id, parent_span_id, agent_name, agent_version, span_kind,
        span_name, start_time, end_time, duration_ms, status, error_message, llm_usage, input_payload,
        output_payload, user_id_hashed, customer_id, sdk_version, ingested_at)) AS versions,
    count(DISTINCT arrival) AS partitions,
    date_diff('hour', min(arrival_hour), max(arrival_hour)) AS spread_hours,
    coalesce(spread_hours > 24, false) AS beyond_replay
FROM deliveries
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
