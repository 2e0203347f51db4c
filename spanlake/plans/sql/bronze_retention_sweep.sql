SELECT year, month, day,
    (DATE '2026-06-02' - try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE))::INT AS age_days,
    CASE WHEN age_days >= 365 THEN 'expired' WHEN age_days >= 30 THEN 'cold' ELSE 'hot' END AS tier,
    partitions, events, CASE WHEN tier = 'expired' THEN 0 ELSE events END AS events_kept
FROM (
    SELECT year, month, day, count(DISTINCT hour) AS partitions, count(*) AS events
    FROM bronze_events GROUP BY ALL
)
