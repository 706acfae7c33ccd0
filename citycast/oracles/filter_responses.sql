-- Served forecast responses (status 200), each response_id once; fetched_at as UTC wall time.
SELECT DISTINCT response_id, city, cnt, run_date, timezone('UTC', fetched_at) AS fetched_at, body
FROM forecast_responses
WHERE status = 200
