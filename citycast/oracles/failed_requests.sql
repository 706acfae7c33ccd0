-- Forecast requests without a usable response, classed, and whether a later success on the run exists.
WITH r AS (
    SELECT DISTINCT response_id, city, run_date, status, fetched_at FROM forecast_responses
)
SELECT f.response_id, f.city, f.run_date, f.status,
       CASE WHEN f.status IS NULL THEN 'transport'
            WHEN f.status BETWEEN 400 AND 499 THEN 'client_error'
            WHEN f.status BETWEEN 500 AND 599 THEN 'server_error'
            ELSE 'other' END AS reason,
       EXISTS (SELECT 1 FROM r s WHERE s.city = f.city AND s.run_date = f.run_date
               AND s.status = 200 AND s.fetched_at > f.fetched_at) AS retried
FROM r f
WHERE f.status IS NULL OR f.status <> 200
