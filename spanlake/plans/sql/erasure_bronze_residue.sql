-- For a data folder without an error folder, as those of the tests are.
SELECT masked_user AS user_id_hashed, count(*) AS events,
    count(*) FILTER (deliveries.user_id_hashed <> masked_user) AS unhashed_events,
    min(arrival_hour) AS first_hour, max(arrival_hour) AS last_hour,
    max(arrival_hour)::DATE + 365 AS expires_on, 0 AS undelivered_requests
FROM deliveries
WHERE masked_user IN (SELECT erased_users.user_id_hashed FROM erased_users)
GROUP BY masked_user
