SELECT agent_name, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS calls,
    count(*) FILTER (failed) AS failed_calls, failed_calls / calls AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, start_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM live_spans WHERE span_kind IN ('llm_call', 'tool_call')
)
GROUP BY 1, 2
HAVING failed_calls >= 3 AND failed_calls * 4 >= calls
