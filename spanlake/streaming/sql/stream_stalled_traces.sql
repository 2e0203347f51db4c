SELECT trace_id, first_hour, count(*) FILTER (arrival_hour <= first_hour + INTERVAL 2 HOUR) AS spans_by_deadline,
    min(arrival_hour) FILTER (span_kind = 'conversation') AS resolved_hour
FROM (SELECT *, min(arrival_hour) OVER (PARTITION BY trace_id) AS first_hour FROM live_spans)
WHERE first_hour + INTERVAL 2 HOUR < (SELECT max(arrival_hour) FROM live_spans)
GROUP BY 1, 2
HAVING resolved_hour IS NULL OR resolved_hour > first_hour + INTERVAL 2 HOUR
