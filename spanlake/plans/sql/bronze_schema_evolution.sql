SELECT request_id, event_id,
    CASE WHEN received < TIMESTAMP '2026-06-02 08:00:00' THEN 1 ELSE 2 END AS schema_version,
    total_tokens,
    CASE WHEN schema_version = 2 THEN try_cast(doc ->> '$.llm_usage.cached_tokens' AS INT) END AS cached_tokens,
    CASE WHEN schema_version = 2 THEN doc ->> 'deploy_zone' END AS deploy_zone
FROM landed_requests
WHERE schema_version = 1
    OR (doc ->> '$.llm_usage.cached_tokens') IS NULL
    OR (json_type(doc, '$.llm_usage.cached_tokens') LIKE '%INT' AND cached_tokens IS NOT NULL)
