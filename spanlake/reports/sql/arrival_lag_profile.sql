SELECT *, CASE WHEN lag_hours IS NOT NULL
    THEN sum(events) OVER (kind ORDER BY lag_hours) / sum(events) OVER kind END AS cumulative_share
FROM (
    SELECT span_kind, date_diff('hour', date_trunc('hour', start_ts), arrival_hour) AS lag_hours, count(*) AS events
    FROM deliveries GROUP BY 1, 2
)
WINDOW kind AS (PARTITION BY span_kind, lag_hours IS NULL)
