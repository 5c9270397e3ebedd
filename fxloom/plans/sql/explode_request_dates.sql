-- Every request's date elements, one row each, with strict calendar dates parsed.
WITH info AS (
    SELECT id, process_name, ts_requested, additional_info,
           CASE WHEN json_valid(additional_info) THEN additional_info END AS doc
    FROM fx_requests
), arrays AS (
    SELECT id, process_name, ts_requested, additional_info, doc,
           CASE WHEN json_type(doc, '$.dates') = 'ARRAY' THEN json_extract(doc, '$.dates')
                WHEN json_type(doc, '$.ADDITIONAL_INFO.dates') = 'ARRAY' THEN json_extract(doc, '$.ADDITIONAL_INFO.dates')
           END AS arr
    FROM info
), elements AS (
    SELECT id, unnest(from_json(arr, '["JSON"]')) AS e,
           generate_subscripts(from_json(arr, '["JSON"]'), 1) - 1 AS pos
    FROM arrays WHERE arr IS NOT NULL
), element_rows AS (
    SELECT id, CAST(pos AS INTEGER) AS pos,
           CASE WHEN json_type(e) = 'NULL' THEN NULL
                WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$')
                ELSE CAST(e AS VARCHAR) END AS date_text,
           CASE WHEN json_type(e) = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(e, '$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(e, '$'), '%Y-%m-%d') AS DATE) END AS requested_date
    FROM elements
)
SELECT id AS request_id, pos, date_text, requested_date FROM element_rows
