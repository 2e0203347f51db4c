WITH calls AS (
    SELECT * FROM spans WHERE span_kind = 'llm_call' AND end_ts > start_ts
), levels AS (
    SELECT customer_id, moment, sum(change) OVER (PARTITION BY customer_id ORDER BY moment) AS running
    FROM (SELECT customer_id, unnest([start_ts, end_ts]) AS moment, unnest([1, -1]) AS change FROM calls)
), minutes AS (
    SELECT customer_id, date_trunc('minute', start_ts) AS minute, count(*) AS starts,
        coalesce(sum(llm_usage.total_tokens), 0) AS tokens
    FROM calls GROUP BY 1, 2
)
SELECT busiest.customer_id, calls, peak_calls, peak_at, peak_tokens_per_minute, peak_minute
FROM (
    SELECT customer_id, max(running)::BIGINT AS peak_calls, first(moment ORDER BY running DESC, moment) AS peak_at
    FROM levels GROUP BY 1
) highest JOIN (
    SELECT customer_id, sum(starts)::BIGINT AS calls, max(tokens)::BIGINT AS peak_tokens_per_minute,
        first(minute ORDER BY tokens DESC, minute) AS peak_minute
    FROM minutes GROUP BY 1
) busiest ON highest.customer_id IS NOT DISTINCT FROM busiest.customer_id
