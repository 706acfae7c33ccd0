-- Country codes of valid documents that no continent-by-code row matches; null is one value.
WITH served AS (
    SELECT DISTINCT response_id, body FROM forecast_responses WHERE status = 200
), docs AS (
    SELECT response_id, body AS j FROM served
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), countries AS (
    SELECT response_id,
           CASE WHEN json_type(j, '$.city.country') = 'VARCHAR' THEN json_extract_string(j, '$.city.country') END AS country
    FROM docs
)
SELECT country, count(DISTINCT response_id) AS n_responses
FROM countries c
WHERE NOT EXISTS (SELECT 1 FROM continent_codes k WHERE k.cca2 = c.country)
GROUP BY country
