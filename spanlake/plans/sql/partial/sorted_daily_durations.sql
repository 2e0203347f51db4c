-- All durations of each day, whose percentiles the sketches estimate.
SELECT agent_name, day_bucket, list_sort(list(conversation_duration_ms)) AS durations
FROM started WHERE conversation_duration_ms IS NOT NULL GROUP BY ALL
