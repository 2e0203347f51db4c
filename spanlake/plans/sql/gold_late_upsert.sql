WITH first_load AS (
    SELECT agent_name, customer_id, hour_bucket,
        count(*) FILTER (epoch_us(processed_at) <= epoch_us(hour_bucket + INTERVAL 3 HOUR)) AS punctual
    FROM started GROUP BY ALL
)
SELECT gold.*,
    CASE punctual WHEN 0 THEN 'inserted' WHEN conversations THEN 'kept' ELSE 'updated' END AS action,
    punctual AS conversations_before
FROM hourly_gold gold
JOIN first_load ON gold.agent_name = first_load.agent_name AND gold.hour_bucket = first_load.hour_bucket
    AND gold.customer_id IS NOT DISTINCT FROM first_load.customer_id
