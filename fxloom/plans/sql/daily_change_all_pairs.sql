-- Percent change against the calendar day before, for every pair; a zero
-- previous rate gives NULL.
WITH long AS (
    SELECT id, date_val, pair, rate, updated_at
    FROM (FROM fx_rates UNPIVOT INCLUDE NULLS (rate FOR pair IN (COLUMNS('^usd'))))
)
SELECT
    cur.pair,
    prev.date_val AS prev_date,
    cur.date_val,
    prev.rate AS prev_rate,
    cur.rate,
    CASE WHEN prev.rate <> 0 THEN
        round((((cur.rate - prev.rate) / prev.rate) * 100)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE
    END AS prc_change
FROM long AS prev
JOIN long AS cur ON cur.pair = prev.pair AND cur.date_val - 1 = prev.date_val
