-- Disagreements between the rate table and the newest successful document of each date.
WITH candidates AS (
    SELECT last_modified, data,
           CAST(try_strptime(regexp_extract(filename, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '%Y-%m-%d') AS DATE) AS date_val
    FROM fx_raw
    WHERE CASE WHEN data IS NOT NULL AND json_valid(data) THEN
              json_type(data, '$.success') = 'BOOLEAN' AND CAST(json_extract(data, '$.success') AS BOOLEAN)
          ELSE false END
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY date_val ORDER BY last_modified DESC, data DESC) AS rn
    FROM candidates WHERE date_val IS NOT NULL
), quotes AS (
    SELECT date_val, last_modified, json_extract(data, '$.quotes') AS q
    FROM newest WHERE rn = 1 AND json_type(data, '$.quotes') = 'OBJECT'
), entries AS (
    SELECT date_val, last_modified, q, unnest(json_keys(q)) AS k FROM quotes
), documents AS (
    SELECT lower(k) AS pair, date_val,
           CASE WHEN json_type(json_extract(q, '$."' || k || '"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(q, '$."' || k || '"') AS DOUBLE) END AS rate,
           last_modified AS updated_at
    FROM entries
), long AS (
    SELECT date_val, pair, rate, updated_at
    FROM (FROM fx_rates UNPIVOT INCLUDE NULLS (rate FOR pair IN (COLUMNS('^usd'))))
), judged AS (
    SELECT pair, date_val, l.rate AS table_rate, d.rate AS document_rate,
           l.updated_at AS table_updated_at, d.updated_at AS document_updated_at,
           CASE WHEN l.in_table IS NULL AND d.rate IS NOT NULL THEN 'not_in_table'
                WHEN l.rate IS NULL AND d.rate IS NOT NULL THEN 'no_rate'
                WHEN l.rate IS NOT NULL AND d.rate IS NULL THEN 'no_document'
                WHEN l.rate <> d.rate THEN 'different' END AS problem
    FROM (SELECT *, true AS in_table FROM long) AS l FULL JOIN documents AS d USING (pair, date_val)
)
FROM judged WHERE problem IS NOT NULL
