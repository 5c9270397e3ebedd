-- The six declared data tests: unique and not_null on fx_rates.id,
-- fx_rates.date_val and the weekly comparison's week_comparison_text.
WITH comparison AS (
WITH base AS (
    SELECT id, date_val, usdmxn AS rate, updated_at,
           CAST(date_trunc('week', date_val) AS DATE) AS first_week_day
    FROM fx_rates
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY first_week_day ORDER BY date_val DESC, id DESC NULLS LAST) AS rn
    FROM base
), weekly AS (
    SELECT first_week_day,
           max(CASE WHEN rn = 1 THEN rate END) AS last_val,
           max(rate) AS max_val,
           sum(rate::VARCHAR::DECIMAL(38, 18))::DOUBLE / count(rate) AS avg_val,
           max(updated_at) AS max_updated_at
    FROM ranked
    GROUP BY first_week_day
)
SELECT
    strftime(prev.first_week_day, '%Y-%m-%d') || '/' || strftime(curr.first_week_day, '%Y-%m-%d') AS week_comparison_text,
    prev.first_week_day AS prev_first_week_day,
    curr.first_week_day AS curr_first_week_day,
    curr.last_val AS curr_last_val,
    prev.last_val AS prev_last_val,
    prev.last_val - curr.last_val AS diff_last_val,
    ((prev.last_val - curr.last_val) / prev.last_val) * 100 AS percentage_diff_last_val,
    curr.max_val AS curr_max_val,
    prev.max_val AS prev_max_val,
    prev.max_val - curr.max_val AS diff_max_val,
    ((prev.max_val - curr.max_val) / prev.max_val) * 100 AS percentage_diff_max_val,
    curr.avg_val AS curr_avg_val,
    prev.avg_val AS prev_avg_val,
    prev.avg_val - curr.avg_val AS diff_avg_val,
    ((prev.avg_val - curr.avg_val) / prev.avg_val) * 100 AS percentage_diff_avg_val,
    CASE WHEN prev.last_val - curr.last_val > 0 THEN 'INCREASE'
         WHEN prev.last_val - curr.last_val < 0 THEN 'DECREASE'
         ELSE 'SAME' END AS slope,
    curr.max_updated_at AS last_updated_run,
    TIMESTAMP '2027-01-02 06:00:00' AS run_timestamp
FROM weekly AS curr
JOIN weekly AS prev ON curr.first_week_day = prev.first_week_day + 7
ORDER BY prev_first_week_day
), results AS (
    SELECT 'fx_rates' AS model, 'id' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM (SELECT id FROM fx_rates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'fx_rates', 'id', 'not_null', (SELECT count(*) FROM fx_rates WHERE id IS NULL)
    UNION ALL
    SELECT 'fx_rates', 'date_val', 'unique',
           (SELECT count(*) FROM (SELECT date_val FROM fx_rates WHERE date_val IS NOT NULL GROUP BY date_val HAVING count(*) > 1))
    UNION ALL
    SELECT 'fx_rates', 'date_val', 'not_null', (SELECT count(*) FROM fx_rates WHERE date_val IS NULL)
    UNION ALL
    SELECT 'weekly_comparison', 'week_comparison_text', 'unique',
           (SELECT count(*) FROM (SELECT week_comparison_text FROM comparison WHERE week_comparison_text IS NOT NULL
                                  GROUP BY week_comparison_text HAVING count(*) > 1))
    UNION ALL
    SELECT 'weekly_comparison', 'week_comparison_text', 'not_null',
           (SELECT count(*) FROM comparison WHERE week_comparison_text IS NULL)
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results
