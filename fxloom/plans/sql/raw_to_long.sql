-- Quotes of the newest successful raw document per date (ties: greater text),
-- one row per quote key in lower case; a value that is not a JSON number is NULL.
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
)
SELECT lower(k) AS pair, date_val,
       CASE WHEN json_type(json_extract(q, '$."' || k || '"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract(q, '$."' || k || '"') AS DOUBLE) END AS rate,
       last_modified AS updated_at
FROM entries
