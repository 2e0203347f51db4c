-- The first copy of each span that arrived on time.
SELECT * FROM deliveries
WHERE well_formed
    AND start_ts >= arrival_hour - INTERVAL 24 HOUR AND start_ts < arrival_hour + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY event_id, start_ts ORDER BY arrival_hour, ingested_ts NULLS LAST) = 1
