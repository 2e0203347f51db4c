SELECT agent_name, customer_id, hour_bucket,
    CASE WHEN bool_and(erased) THEN 'deleted' ELSE 'updated' END AS action,
    count(*) AS conversations_before,
    count(*) FILTER (NOT erased) AS conversations,
    count(DISTINCT user_id_hashed) FILTER (NOT erased) AS unique_users,
    sum(total_cost_usd) FILTER (NOT erased) AS total_cost_usd
FROM (
    SELECT *, coalesce(user_id_hashed IN (SELECT user_id_hashed FROM erased_users), false) AS erased FROM started
)
GROUP BY 1, 2, 3
HAVING bool_or(erased)
