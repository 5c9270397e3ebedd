-- NULL rows of every rate-table column.
WITH counts AS (SELECT count_if(COLUMNS(*) IS NULL) FROM fx_rates)
UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_rows
