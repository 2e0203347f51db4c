-- The true distinct users per day, which the sketches estimate.
SELECT if(grouping(customer_id) = 1, 'agent', 'tenant') AS level, agent_name, customer_id, day_bucket,
    count(*) AS conversations, count(DISTINCT user_id_hashed) AS unique_users
FROM started GROUP BY agent_name, day_bucket, ROLLUP (customer_id)
