SELECT erasure_id, user_id_hashed,
    CASE WHEN erasure_id = min(erasure_id) OVER (PARTITION BY user_id_hashed)
        THEN coalesce(held, 0) ELSE 0 END AS deleted_conversations
FROM erased_users
LEFT JOIN (SELECT user_id_hashed, count(*) AS held FROM silver_conversations GROUP BY 1) USING (user_id_hashed)
