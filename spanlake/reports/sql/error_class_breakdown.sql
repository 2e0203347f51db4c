WITH failures AS (
    SELECT *, CASE WHEN contains(error_message, ': ') THEN split_part(error_message, ': ', 1) END AS error_class,
        count(error_message) OVER (PARTITION BY agent_name, span_kind, error_message) AS frequency,
        count(*) OVER (PARTITION BY agent_name) AS of_agent
    FROM spans WHERE failed
)
SELECT agent_name, span_kind, error_class, count(*) AS spans, count(DISTINCT trace_id) AS traces,
    count(DISTINCT customer_id) AS tenants, first(error_message ORDER BY frequency DESC, error_message) AS top_message,
    count(*) / max(of_agent) AS share_of_agent
FROM failures
GROUP BY 1, 2, 3
