SELECT *, requests / sum(requests) OVER (PARTITION BY hour_bucket) AS share
FROM (
    SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_bucket,
        CASE WHEN outcome <> 'accepted' THEN outcome WHEN fits THEN 'delivered' ELSE 'conversion_failed' END AS fate,
        count(*) AS requests, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM validated_requests GROUP BY 1, 2
)
