-- The hashed user of each erasure request.
SELECT erasure_id, sha256(nullif(user_id, ''))[:16] AS user_id_hashed FROM erasure_requests
