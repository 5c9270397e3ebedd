-- Flagship requests whose status is exactly 'Requested' or 'Failed'.
SELECT * FROM fx_requests
WHERE process_name = 'Historical Exchange Data Reports for USD' AND status IN ('Requested', 'Failed')
