WITH timed AS (
    SELECT *, date_trunc('hour', instant(conversation_start)) AS bucket FROM audit_silver
), hours AS (
    SELECT agent_name, customer_id, bucket, count(*) AS conversations,
        count(*) FILTER (conversation_status = 'error') AS error_count, sum(total_tokens) AS total_tokens,
        sum(input_tokens) AS input_tokens, sum(output_tokens) AS output_tokens, sum(total_cost_usd) AS total_cost_usd,
        count(DISTINCT user_id_hashed) AS unique_users, avg(llm_call_count) AS mean_calls,
        count(conversation_duration_ms) AS n, list(conversation_duration_ms ORDER BY conversation_duration_ms) AS sorted
    FROM timed WHERE bucket IS NOT NULL GROUP BY ALL
), bounded AS (
    SELECT *, [[sorted[least(greatest((n * p + 99) // 100 + side * (n // 1000), 1), n)] FOR side IN [-1, 1]]
        FOR p IN [50, 95, 99]] AS allowed
    FROM hours
), days AS (
    SELECT agent_name, customer_id, date_trunc('day', bucket)::TIMESTAMP AS bucket,
        sum(conversations)::BIGINT AS conversations,
        sum(error_count) AS error_count, sum(total_tokens) AS total_tokens, sum(total_cost_usd) AS total_cost_usd,
        sum(unique_users) AS summed_users,
        [quantile_disc(allowed[2][1], 0.95), quantile_disc(allowed[2][2], 0.95)] AS allowed_day
    FROM bounded GROUP BY ALL
), expected AS (
    SELECT 'hourly' AS grain, * FROM bounded UNION ALL BY NAME SELECT 'daily' AS grain, * FROM days
), gold AS (
    SELECT *, count(*) OVER same AS gold_rows FROM (
        SELECT 'hourly' AS grain, make_timestamp(epoch_us(hour_bucket)) AS bucket, * FROM audit_gold_hourly
        UNION ALL BY NAME SELECT 'daily' AS grain, day_bucket::TIMESTAMP AS bucket, * FROM audit_gold_daily
    ) WINDOW same AS (PARTITION BY grain, agent_name, customer_id, bucket) QUALIFY row_number() OVER same = 1
), compared AS (
    SELECT coalesce(e.grain, g.grain) AS grain, coalesce(e.agent_name, g.agent_name) AS agent_name,
        coalesce(e.customer_id, g.customer_id) AS customer_id, coalesce(e.bucket, g.bucket) AS bucket,
        coalesce(gold_rows, 0) AS gold_rows, coalesce(e.conversations, 0) AS silver_rows,
        round(e.error_count * 10000 / e.conversations) / 100 AS rate,
        1e-9 * greatest(abs(e.total_cost_usd), 1) AS cost_slack, 1e-9 * greatest(abs(mean_calls), 1) AS call_slack,
        -- Each measure with its stored value, and the least and the greatest that agree.
        map_entries(MAP {
            'conversations': [g.conversations, e.conversations, e.conversations]::DOUBLE[],
            'error_count': [g.error_count, e.error_count, e.error_count],
            'error_rate_pct': [error_rate_pct, rate - 0.015, rate + 0.015],
            'total_tokens': [g.total_tokens, e.total_tokens, e.total_tokens],
            'input_tokens': [g.input_tokens, e.input_tokens, e.input_tokens],
            'output_tokens': [g.output_tokens, e.output_tokens, e.output_tokens],
            'total_cost_usd': [g.total_cost_usd, e.total_cost_usd - cost_slack, e.total_cost_usd + cost_slack],
            'unique_users': [g.unique_users, e.unique_users, e.unique_users],
            'latency_p50_ms': [latency_p50_ms, allowed[1][1], allowed[1][2]],
            'latency_p95_ms': [latency_p95_ms, allowed[2][1], allowed[2][2]],
            'latency_p99_ms': [latency_p99_ms, allowed[3][1], allowed[3][2]],
            'avg_llm_calls_per_conversation':
                [avg_llm_calls_per_conversation, mean_calls - call_slack, mean_calls + call_slack],
            'unique_users_sum_of_hourly': [unique_users_sum_of_hourly, summed_users, summed_users],
            'latency_p95_ms_day': [latency_p95_ms_day, allowed_day[1], allowed_day[2]]}) AS measures
    FROM expected e FULL JOIN gold g ON e.grain = g.grain AND e.bucket = g.bucket
        AND e.agent_name IS NOT DISTINCT FROM g.agent_name AND e.customer_id IS NOT DISTINCT FROM g.customer_id
), judged AS (
    SELECT *, [m.key FOR m IN measures
        IF NOT coalesce(m.value[1] BETWEEN m.value[2] AND m.value[3], m.value[1] IS NULL AND m.value[2] IS NULL)
        ] AS differing
    FROM compared
)
SELECT grain, agent_name, customer_id, bucket,
    CASE WHEN gold_rows = 0 THEN 'missing' WHEN silver_rows = 0 THEN 'orphaned'
        WHEN gold_rows > 1 THEN 'duplicate' WHEN len(differing) > 0 THEN 'stale' END AS finding,
    CASE WHEN finding = 'stale' THEN array_to_string(differing, ',') END AS stale_columns, gold_rows, silver_rows
FROM judged WHERE finding IS NOT NULL
