-- Flagship requests with status 'Requested' or beginning with 'Failed' (case-sensitive).
SELECT id, additional_info FROM fx_requests
WHERE process_name = 'Historical Exchange Data Reports for USD' AND (status = 'Requested' OR starts_with(status, 'Failed'))
