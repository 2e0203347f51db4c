WITH versions AS (
    SELECT agent_name, agent_version, count(*) AS n, sum(is_error::INT) AS errors,
        quantile_disc(conversation_duration_ms, 0.95)::BIGINT AS p95, avg(coalesce(total_cost_usd, 0)) AS cost
    FROM (SELECT *, coalesce(conversation_status = 'error', false) AS is_error FROM silver_conversations)
    WHERE regexp_matches(agent_version, '^\d+\.\d+\.\d+') GROUP BY 1, 2
), paired AS (
    SELECT *, lag(versions) OVER (PARTITION BY agent_name ORDER BY
        string_split(regexp_extract(agent_version, '^\d+\.\d+\.\d+'), '.')::HUGEINT[], agent_version) AS former
    FROM versions
)
SELECT agent_name, agent_version, former.agent_version AS previous_version, n AS conversations,
    errors / n AS error_rate, p95 AS latency_p95_ms, cost AS avg_cost_usd, p95 - former.p95 AS p95_change_ms,
    CASE WHEN q > 0 AND q < 1
        THEN (errors / n - former.errors / former.n) / sqrt(q * (1 - q) * (1 / n + 1 / former.n)) END AS error_z
FROM (SELECT *, (errors + former.errors) / (n + former.n) AS q FROM paired)
