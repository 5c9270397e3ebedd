-- Per pair and Monday week: closing rate (latest date, then greatest id, NULL
-- id lowest; NULL kept), highest and average rate, latest update.
WITH base AS (
    SELECT id, date_val, pair, rate, updated_at,
           CAST(date_trunc('week', date_val) AS DATE) AS first_week_day
    FROM (FROM fx_rates UNPIVOT INCLUDE NULLS (rate FOR pair IN (COLUMNS('^usd'))))
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY pair, first_week_day ORDER BY date_val DESC, id DESC NULLS LAST) AS rn
    FROM base
)
SELECT pair, first_week_day,
       max(CASE WHEN rn = 1 THEN rate END) AS last_weekly_value,
       max(rate) AS max_val,
       sum(rate::VARCHAR::DECIMAL(38, 18))::DOUBLE / count(rate) AS avg_val,
       max(updated_at) AS max_updated_at
FROM ranked
GROUP BY pair, first_week_day
