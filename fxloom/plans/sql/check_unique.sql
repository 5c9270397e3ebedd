-- Repeated non-NULL values of the rate table's id and date_val, as text.
SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS n
FROM fx_rates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'date_val', strftime(date_val, '%Y-%m-%d'), count(*)
FROM fx_rates WHERE date_val IS NOT NULL GROUP BY date_val HAVING count(*) > 1
