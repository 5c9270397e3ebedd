-- Each pair's latest rate on or before every calendar day since its first one.
WITH long AS (
    SELECT id, date_val, pair, rate
    FROM (FROM fx_rates UNPIVOT INCLUDE NULLS (rate FOR pair IN (COLUMNS('^usd'))))
    WHERE rate IS NOT NULL AND date_val IS NOT NULL
), chosen AS (
    SELECT pair, date_val, rate FROM long
    QUALIFY row_number() OVER (PARTITION BY pair, date_val ORDER BY id DESC NULLS LAST, rate DESC) = 1
), days AS (
    SELECT pair, CAST(unnest(generate_series(min(date_val), (SELECT max(date_val) FROM fx_rates), INTERVAL 1 DAY)) AS DATE) AS date
    FROM chosen GROUP BY pair
)
SELECT days.pair, days.date, chosen.rate, chosen.date_val AS rate_date
FROM days ASOF JOIN chosen ON days.pair = chosen.pair AND days.date >= chosen.date_val
