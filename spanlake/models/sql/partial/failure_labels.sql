-- The conversations that the failure model scores, and the baseline score of each.
SELECT trace_id, if(start_ts < '2026-05-22', 'train', 'test') AS split, is_error AS label, coalesce(
    avg(is_error::INT) FILTER (split = 'train') OVER (PARTITION BY agent_name),
    avg(is_error::INT) FILTER (split = 'train') OVER ()) AS agent_rate
FROM started
