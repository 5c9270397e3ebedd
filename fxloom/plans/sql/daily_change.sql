-- USD/MXN percent change against the calendar day before: an inner self-join
-- on the exact one-day offset, rounded to two decimals (halves away from zero).
SELECT
    prev.date_val AS prev_date,
    cur.date_val,
    prev.usdmxn AS prev_usdmxn,
    cur.usdmxn,
    round((((cur.usdmxn - prev.usdmxn) / prev.usdmxn) * 100)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS prc_change
FROM fx_rates AS prev
JOIN fx_rates AS cur ON cur.date_val - 1 = prev.date_val
