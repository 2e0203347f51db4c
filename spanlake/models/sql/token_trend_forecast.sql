WITH history AS (
    SELECT agent_name, customer_id, day_bucket - DATE '2026-05-01' AS number, total_tokens
    FROM started WHERE number BETWEEN 0 AND 27
), daily AS (
    SELECT agent_name, customer_id, number, coalesce(sum(total_tokens), 0) AS tokens
    FROM (
        SELECT * FROM history
        UNION ALL
        SELECT agent_name, customer_id, unnest(range(28)), 0 FROM (SELECT DISTINCT agent_name, customer_id FROM history)
    )
    GROUP BY ALL
), lines AS (
    SELECT agent_name, customer_id, regr_slope(tokens, number) AS slope, regr_intercept(tokens, number) AS intercept,
        avg(tokens) FILTER (number >= 21) AS trailing_mean_tokens, unnest(range(28, 35)) AS ahead
    FROM daily GROUP BY 1, 2
)
SELECT agent_name, customer_id, DATE '2026-05-01' + ahead::INT AS forecast_day,
    greatest(intercept + slope * ahead, 0) AS forecast_tokens, slope, intercept, trailing_mean_tokens
FROM lines
