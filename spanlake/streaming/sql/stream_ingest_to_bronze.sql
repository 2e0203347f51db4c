SELECT * EXCLUDE (received, doc) FROM landed_requests
