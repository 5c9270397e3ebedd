-- One extraction pass by the sequential script's rules: status 'Requested' or
-- beginning with 'Failed', distinct valid dates per request, completed dates skipped.
WITH pending AS (
    SELECT * FROM fx_requests
    WHERE process_name = 'Historical Exchange Data Reports for USD' AND (status = 'Requested' OR starts_with(status, 'Failed'))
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
), dates AS (
    SELECT DISTINCT id, process_name, d FROM element_dates WHERE d IS NOT NULL
), done AS (
    SELECT DISTINCT process_name, extract_date FROM fx_extracted_dates WHERE status = 'Completed'
), marked AS (
    SELECT x.*, dn.extract_date IS NOT NULL AS is_done
    FROM dates AS x LEFT JOIN done AS dn ON dn.process_name = x.process_name AND dn.extract_date = x.d
), fetched AS (
    SELECT DISTINCT d AS date FROM marked WHERE NOT is_done
), answers AS (
    SELECT f.date,
           CASE WHEN r.http_status = 200 AND json_valid(r.body) THEN
               CASE WHEN json_type(r.body, '$.success') = 'BOOLEAN'
                         AND CAST(json_extract(r.body, '$.success') AS BOOLEAN) THEN 'Completed' ELSE 'Failed' END
           ELSE 'Failed' END AS outcome
    FROM fetched AS f LEFT JOIN fx_api_responses AS r ON r.request_date = f.date
), invalid AS (
    SELECT id, count(*) AS n
    FROM (SELECT id FROM element_dates WHERE d IS NULL UNION ALL SELECT id FROM arrays WHERE arr IS NULL)
    GROUP BY id
), counts AS (
    SELECT m.id,
           count(*) FILTER (WHERE m.is_done) AS skipped,
           count(*) FILTER (WHERE NOT m.is_done) AS fetched,
           count(*) FILTER (WHERE NOT m.is_done AND coalesce(a.outcome, 'Failed') = 'Failed') AS fetch_failed
    FROM marked AS m LEFT JOIN answers AS a ON a.date = m.d
    GROUP BY m.id
), totals AS (
    SELECT p.id, p.process_name,
           coalesce(c.skipped, 0) AS dates_skipped,
           coalesce(c.fetched, 0) AS dates_fetched,
           coalesce(c.fetch_failed, 0) + coalesce(i.n, 0) AS dates_failed
    FROM pending AS p LEFT JOIN counts AS c ON c.id = p.id LEFT JOIN invalid AS i ON i.id = p.id
)
SELECT id AS request_id, dates_skipped, dates_fetched, dates_failed,
       CASE WHEN dates_failed = 0 THEN 'Completed' ELSE 'Failed: ' || dates_failed END AS status
FROM totals
