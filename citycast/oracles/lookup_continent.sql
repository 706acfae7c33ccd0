-- Continent of each valid document's country code: first lookup row in file order, else 'unknown'.
WITH served AS (
    SELECT DISTINCT response_id, body FROM forecast_responses WHERE status = 200
), docs AS (
    SELECT response_id, body AS j FROM served
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), countries AS (
    SELECT response_id,
           CASE WHEN json_type(j, '$.city.country') = 'VARCHAR' THEN json_extract_string(j, '$.city.country') END AS country
    FROM docs
), ranked AS (
    SELECT cca2, continent, row_number() OVER (PARTITION BY cca2 ORDER BY row_pos) AS rank_in_code
    FROM continent_codes WHERE cca2 IS NOT NULL
), first_rows AS (
    SELECT cca2, continent, true AS matched FROM ranked WHERE rank_in_code = 1
)
SELECT c.response_id, c.country,
       CASE WHEN f.matched THEN f.continent ELSE 'unknown' END AS continent
FROM countries c LEFT JOIN first_rows f ON c.country = f.cca2
