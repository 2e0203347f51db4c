SELECT agent_name, sdk_version, count(user_id_hashed) AS with_user, count(leaked) AS unhashed,
    count(DISTINCT leaked) AS distinct_unhashed, count(*) FILTER (contains(leaked, '@')) AS email_like,
    unhashed / nullif(with_user, 0) AS unhashed_share
FROM (SELECT *, nullif(user_id_hashed, masked_user) AS leaked FROM deliveries)
GROUP BY 1, 2
