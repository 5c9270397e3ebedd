-- Every state of the USD/MXN weekly report: at each moment at which a document of a week or of the week before
-- arrived, the known rates of both weeks are looked up anew; moments that leave them as they were are dropped.
WITH documents AS (
    SELECT last_modified AS moment, max(data) AS data,
           CAST(try_strptime(regexp_extract(filename, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '%Y-%m-%d') AS DATE) AS date_val
    FROM fx_raw
    WHERE CASE WHEN data IS NOT NULL AND json_valid(data) THEN
              json_type(data, '$.success') = 'BOOLEAN' AND CAST(json_extract(data, '$.success') AS BOOLEAN)
          ELSE false END
    GROUP BY ALL HAVING date_val IS NOT NULL
), quotes AS (
    SELECT date_val, moment, json_extract(data, '$.quotes.USDMXN') AS quote, CAST(date_trunc('week', date_val) AS DATE) AS week FROM documents
), moments AS (
    SELECT DISTINCT week + later AS week, moment FROM quotes, (VALUES (0), (7)) AS offsets(later)
), known AS (
    SELECT m.week AS report_week, m.moment, q.week, q.date_val, q.quote,
           CASE WHEN json_type(q.quote) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(q.quote AS DOUBLE) END AS rate
    FROM moments AS m JOIN quotes AS q ON q.week IN (m.week, m.week - 7) AND q.moment <= m.moment
    QUALIFY row_number() OVER (PARTITION BY m.week, m.moment, q.date_val ORDER BY q.moment DESC) = 1
), states AS (
    SELECT report_week, moment, coalesce(list((date_val, rate) ORDER BY date_val) FILTER (WHERE quote IS NOT NULL), []) AS rates
    FROM known GROUP BY ALL
), changes AS (
    SELECT report_week, moment FROM states
    QUALIFY rates IS DISTINCT FROM coalesce(lag(rates) OVER (PARTITION BY report_week ORDER BY moment), [])
), periods AS (
    SELECT report_week, moment, lead(moment) OVER (PARTITION BY report_week ORDER BY moment) AS valid_to FROM changes
), weekly AS (
    SELECT report_week, moment, week, arg_max_null(rate, date_val) AS last_val, max(rate) AS max_val,
           sum(rate::VARCHAR::DECIMAL(38, 18))::DOUBLE / count(rate) AS avg_val
    FROM known WHERE quote IS NOT NULL GROUP BY ALL
)
SELECT
    periods.moment AS valid_from,
    valid_to,
    strftime(prev.week, '%Y-%m-%d') || '/' || strftime(curr.week, '%Y-%m-%d') AS week_comparison_text,
    prev.week AS prev_first_week_day,
    curr.week AS curr_first_week_day,
    round((curr.last_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS curr_last_val,
    round((prev.last_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS prev_last_val,
    round((prev.last_val - curr.last_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS diff_last_val,
    round(((prev.last_val - curr.last_val) / prev.last_val * 100)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS percentage_diff_last_val,
    round((curr.max_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS curr_max_val,
    round((prev.max_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS prev_max_val,
    round((prev.max_val - curr.max_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS diff_max_val,
    round(((prev.max_val - curr.max_val) / prev.max_val * 100)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS percentage_diff_max_val,
    round((curr.avg_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS curr_avg_val,
    round((prev.avg_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS prev_avg_val,
    round((prev.avg_val - curr.avg_val)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS diff_avg_val,
    round(((prev.avg_val - curr.avg_val) / prev.avg_val * 100)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE AS percentage_diff_avg_val,
    CASE WHEN prev.last_val - curr.last_val > 0 THEN 'INCREASE'
         WHEN prev.last_val - curr.last_val < 0 THEN 'DECREASE'
         ELSE 'SAME' END AS slope
FROM periods
JOIN weekly AS curr ON curr.report_week = periods.report_week AND curr.moment = periods.moment AND curr.week = periods.report_week
JOIN weekly AS prev ON prev.report_week = periods.report_week AND prev.moment = periods.moment AND prev.week = periods.report_week - 7
