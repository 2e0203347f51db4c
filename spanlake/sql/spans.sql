-- The last well-formed copy of each event.
SELECT * FROM deliveries
WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts DESC NULLS LAST, arrival DESC) = 1
