-- One extraction pass by the workflow rules over the flagship process, stated as
-- plain joins (one item per matching ledger row). Run time 2027-01-02 06:00:00.
WITH pending AS (
    SELECT * FROM fx_requests
    WHERE process_name = 'Historical Exchange Data Reports for USD' AND status IN ('Requested', 'Failed')
), info AS (
    SELECT id, process_name, ts_requested,
           CASE WHEN json_valid(additional_info) THEN additional_info END AS doc
    FROM pending
), arrays AS (
    SELECT id, process_name, ts_requested,
           CASE WHEN json_type(doc, '$.dates') = 'ARRAY' THEN json_extract(doc, '$.dates')
                WHEN json_type(doc, '$.ADDITIONAL_INFO.dates') = 'ARRAY' THEN json_extract(doc, '$.ADDITIONAL_INFO.dates')
           END AS arr
    FROM info
), elements AS (
    SELECT id, process_name, ts_requested, unnest(from_json(arr, '["JSON"]')) AS e
    FROM arrays WHERE arr IS NOT NULL
), element_dates AS (
    SELECT id, process_name, ts_requested,
           CASE WHEN json_type(e) = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(e, '$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(e, '$'), '%Y-%m-%d') AS DATE) END AS d
    FROM elements
), items AS (
    SELECT x.id AS request_id, x.process_name, x.ts_requested, x.d AS date,
           coalesce(l.status, 'Untracked') AS initial_status
    FROM element_dates AS x
    LEFT JOIN fx_extracted_dates AS l ON l.extract_date = x.d AND l.process_name = x.process_name
    WHERE x.d IS NOT NULL
    UNION ALL
    SELECT id, process_name, ts_requested, NULL, NULL FROM element_dates WHERE d IS NULL
    UNION ALL
    SELECT id, process_name, ts_requested, NULL, NULL FROM arrays WHERE arr IS NULL
), actions AS (
    SELECT *, CASE WHEN initial_status = 'Completed' THEN 'skip'
                   WHEN initial_status IN ('Failed', 'Untracked') THEN 'fetch'
                   ELSE 'reject' END AS action
    FROM items
), fetched AS (
    SELECT DISTINCT date FROM actions WHERE action = 'fetch' AND date IS NOT NULL
), answers AS (
    SELECT f.date, r.http_status, r.body,
           CASE WHEN r.http_status = 200 AND json_valid(r.body) THEN
               CASE WHEN json_type(r.body, '$.success') = 'BOOLEAN'
                         AND CAST(json_extract(r.body, '$.success') AS BOOLEAN) THEN 'Completed' ELSE 'Failed' END
           ELSE 'Failed' END AS outcome
    FROM fetched AS f LEFT JOIN fx_api_responses AS r ON r.request_date = f.date
), finished AS (
    SELECT a.*, CASE WHEN a.action = 'skip' THEN 'Completed'
                     WHEN a.action = 'fetch' AND a.date IS NOT NULL THEN coalesce(w.outcome, 'Failed')
                     ELSE 'Failed' END AS status
    FROM actions AS a LEFT JOIN answers AS w ON w.date = a.date
), inserts AS (
    SELECT request_id, process_name, date AS extract_date, status, 1 AS record_count, ts_requested,
           TIMESTAMP '2027-01-02 06:00:00' AS ts_completed
    FROM finished WHERE initial_status = 'Untracked' AND date IS NOT NULL
), verdicts AS (
    SELECT p.id AS request_id,
           CASE WHEN coalesce(bool_or(f.status = 'Failed'), false) THEN 'Failed' ELSE 'Completed' END AS request_status
    FROM pending AS p LEFT JOIN finished AS f ON f.request_id = p.id
    GROUP BY p.id
)
SELECT date,
       'https://rates.example.invalid/historical?date=' || strftime(date, '%Y-%m-%d') AS url,
       strftime(date, '%Y-%m-%d') || '.json' AS payload_name,
       strftime(date, '%Y-%m-%d') || '.err' AS error_name
FROM fetched
