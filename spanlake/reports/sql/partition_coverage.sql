WITH filled AS (
    SELECT arrival_hour, count(*) AS events FROM deliveries
    WHERE year BETWEEN 2025 AND 2030 AND arrival_hour IS NOT NULL GROUP BY 1
), clock AS (
    SELECT unnest(generate_series(min(arrival_hour), max(arrival_hour), INTERVAL 1 HOUR)) AS arrival_hour FROM filled
), marked AS (
    SELECT *, events IS NOT NULL AS present,
        row_number() OVER (ORDER BY arrival_hour)
            - row_number() OVER (PARTITION BY events IS NULL ORDER BY arrival_hour) AS run
    FROM clock LEFT JOIN filled USING (arrival_hour)
)
SELECT min(arrival_hour) AS first_hour, max(arrival_hour) AS last_hour, count(*) AS hours, present,
    coalesce(sum(events), 0)::BIGINT AS events
FROM marked
GROUP BY present, run
