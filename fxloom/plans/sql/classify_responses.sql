-- Every recorded answer: 'Completed' only for HTTP 200 with a JSON body whose
-- top-level success is the boolean true; failures keep their body as error text.
WITH judged AS (
    SELECT request_date, body,
           CASE WHEN http_status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body, '$.success') = 'BOOLEAN'
                         AND CAST(json_extract(body, '$.success') AS BOOLEAN) THEN 'Completed' ELSE 'Failed' END
           ELSE 'Failed' END AS status
    FROM fx_api_responses
)
SELECT request_date, status, CASE WHEN status = 'Failed' THEN body END AS error_text FROM judged
