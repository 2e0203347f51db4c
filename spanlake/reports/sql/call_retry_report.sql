WITH calls AS (
    SELECT *, [trace_id, parent_span_id, agent_name, span_kind, span_name] AS series
    FROM spans WHERE span_kind IN ('llm_call', 'tool_call') AND start_ts IS NOT NULL
), marked AS (
    SELECT *, coalesce(lag(failed) OVER in_series AND lag(end_ts) OVER in_series <= start_ts, false) AS is_retry
    FROM calls WINDOW in_series AS (PARTITION BY series ORDER BY start_ts, event_id)
), attempts AS (
    SELECT *, sum((NOT is_retry)::INT) OVER (PARTITION BY series ORDER BY start_ts, event_id) AS attempt FROM marked
)
SELECT agent_name, span_kind, span_name, count(*) AS calls, count(*) FILTER (failed) AS failed_calls,
    count(*) FILTER (is_retry) AS retries, count(*) FILTER (is_retry AND status = 'ok') AS successful_retries,
    max(streak) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY series, attempt) - 1 AS streak FROM attempts)
GROUP BY 1, 2, 3
