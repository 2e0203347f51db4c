-- The last well-formed copy of each event within each partition.
SELECT * FROM deliveries
WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY event_id, arrival ORDER BY ingested_ts DESC NULLS LAST) = 1
