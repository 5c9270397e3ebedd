-- One row per rate-table row and pair column, NULL rates kept.
SELECT id, date_val, pair, rate, updated_at
FROM (FROM fx_rates UNPIVOT INCLUDE NULLS (rate FOR pair IN (COLUMNS('^usd'))))
