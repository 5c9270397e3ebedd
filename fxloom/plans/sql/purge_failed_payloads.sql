-- Every raw row with its verdict: rejected for success false, flagged when
-- missing, unreadable or without a boolean success, kept otherwise.
SELECT filename, last_modified, data,
       CASE WHEN data IS NULL OR NOT json_valid(data) THEN 'flagged'
            WHEN json_type(data, '$.success') = 'BOOLEAN' THEN
                CASE WHEN CAST(json_extract(data, '$.success') AS BOOLEAN) THEN 'kept' ELSE 'rejected' END
            ELSE 'flagged' END AS verdict
FROM fx_raw
