-- Pearson's correlation of the daily changes of every two pairs, over the dates on which both changed.
WITH long AS (
    SELECT id, date_val, pair, rate
    FROM (FROM fx_rates UNPIVOT INCLUDE NULLS (rate FOR pair IN (COLUMNS('^usd'))))
    WHERE rate IS NOT NULL AND date_val IS NOT NULL
), chosen AS (
    SELECT pair, date_val, rate FROM long
    QUALIFY row_number() OVER (PARTITION BY pair, date_val ORDER BY id DESC NULLS LAST, rate DESC) = 1
), changes AS (
    SELECT today.pair, today.date_val, (today.rate - before.rate) / before.rate AS change
    FROM chosen AS today JOIN chosen AS before ON today.pair = before.pair AND today.date_val = before.date_val + 1
    WHERE before.rate <> 0
), names AS (
    SELECT column_name AS pair FROM (DESCRIBE fx_rates) WHERE column_name LIKE 'usd%'
), found AS (
    SELECT a.pair AS pair_a, b.pair AS pair_b, count(*) AS days,
           CASE WHEN min(a.change) <> max(a.change) AND min(b.change) <> max(b.change) THEN corr(a.change, b.change) END AS correlation
    FROM changes AS a JOIN changes AS b ON a.date_val = b.date_val AND a.pair < b.pair
    GROUP BY ALL
)
SELECT a.pair AS pair_a, b.pair AS pair_b, coalesce(days, 0) AS days, correlation
FROM names AS a JOIN names AS b ON a.pair < b.pair
LEFT JOIN found ON found.pair_a = a.pair AND found.pair_b = b.pair
