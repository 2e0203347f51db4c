-- The Bronze rows that have not expired on 29 June 2026, and whether each is cold by then.
SELECT * EXCLUDE (age), age >= 30 AS is_cold FROM (
    SELECT *, coalesce(DATE '2026-06-29' - try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE), 0) AS age
    FROM bronze_events
) WHERE age < 365
