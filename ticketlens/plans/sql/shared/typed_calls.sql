SELECT DISTINCT l.*, c.request_type, c.minute_limit, coalesce(http_status < 400, false) AS ok
FROM request_log l
JOIN classify_requests c USING (request_id)
