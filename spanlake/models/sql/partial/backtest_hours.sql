-- The hours of the forecast week, with their true tokens and those of a week earlier.
WITH hours AS (SELECT agent_name, hour_bucket, sum(total_tokens) AS tokens FROM started GROUP BY ALL),
    week AS (
        SELECT agent_name, unnest(range(TIMESTAMP '2026-05-22', TIMESTAMP '2026-05-29', INTERVAL 1 HOUR))
            AS hour_bucket
        FROM hours WHERE hours.hour_bucket < '2026-05-22' GROUP BY agent_name),
    week_before AS (SELECT * REPLACE (hour_bucket + INTERVAL 7 DAY AS hour_bucket) FROM hours)
SELECT agent_name, hour_bucket, coalesce(hours.tokens, 0) AS actual_tokens,
    coalesce(week_before.tokens, 0) AS last_week_tokens
FROM week
LEFT JOIN hours USING (agent_name, hour_bucket)
LEFT JOIN week_before USING (agent_name, hour_bucket)
