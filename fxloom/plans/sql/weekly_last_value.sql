-- USD/MXN rows with the rate of their week's latest row (ties: greatest id,
-- NULL id lowest), NULL kept.
SELECT id, date_val, usdmxn AS rate, updated_at,
       CAST(date_trunc('week', date_val) AS DATE) AS first_week_day,
       last(usdmxn) OVER (
           PARTITION BY date_trunc('week', date_val)
           ORDER BY date_val ASC NULLS FIRST, id ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_weekly_value
FROM fx_rates
