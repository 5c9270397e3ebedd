-- Freshness of the rate table at 2027-01-02 06:00:00: pass up to 3 days, warn
-- up to 7 days, error beyond or when nothing was ever updated.
WITH latest AS (SELECT max(updated_at) AS latest FROM fx_rates),
aged AS (
    SELECT latest, TIMESTAMP '2027-01-02 06:00:00' - latest AS age FROM latest
)
SELECT
    'fx_rates' AS table_name,
    latest,
    CAST(trunc(epoch(age)) AS BIGINT) AS age_seconds,
    CASE WHEN latest IS NULL THEN 'error'
         WHEN age <= INTERVAL 3 DAY THEN 'pass'
         WHEN age <= INTERVAL 7 DAY THEN 'warn'
         ELSE 'error' END AS status
FROM aged
