-- Entries kept of each valid document with a list (count 40), and the first and last kept dt.
WITH served AS (
    SELECT DISTINCT response_id, body FROM forecast_responses WHERE status = 200
), docs AS (
    SELECT response_id, body AS j
    FROM served
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), listed AS (
    SELECT response_id, j, json_array_length(j, '$.list')::INTEGER AS n_entries
    FROM docs WHERE json_type(j, '$.list') = 'ARRAY'
), kept AS (
    SELECT response_id, j, n_entries, least(n_entries, 40) AS kept FROM listed
)
SELECT response_id, n_entries, kept,
       CASE WHEN kept > 0 AND json_type(j, '$.list[0].dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract(j, '$.list[0].dt')::DOUBLE::BIGINT END AS first_dt,
       CASE WHEN kept > 0 AND json_type(j, '$.list[' || (kept - 1) || '].dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract(j, '$.list[' || (kept - 1) || '].dt')::DOUBLE::BIGINT END AS last_dt
FROM kept
