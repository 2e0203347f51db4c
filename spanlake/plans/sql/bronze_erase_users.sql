WITH owned AS (
    SELECT trace_id, erasure_id FROM deliveries
    JOIN (SELECT user_id_hashed AS masked_user, min(erasure_id) AS erasure_id FROM erased_users GROUP BY 1)
        USING (masked_user)
), deleted AS (
    SELECT erasure_id, 'span' AS kind FROM owned
    UNION ALL
    SELECT erasure_id, 'span' FROM deliveries
    JOIN (SELECT trace_id, min(erasure_id) AS erasure_id FROM owned GROUP BY 1) USING (trace_id)
    WHERE user_id_hashed IS NULL
    UNION ALL
    SELECT min(erasure_id), 'request' FROM named_in_errors JOIN erased_users USING (user_id_hashed) GROUP BY request_id
)
SELECT erasure_id, user_id_hashed,
    count(*) FILTER (kind = 'span') AS deleted_spans, count(*) FILTER (kind = 'request') AS deleted_requests
FROM erased_users LEFT JOIN deleted USING (erasure_id)
GROUP BY ALL
