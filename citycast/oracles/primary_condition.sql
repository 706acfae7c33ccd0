-- First weather condition of every entry of valid documents with a list.
WITH served AS (
    SELECT DISTINCT response_id, body FROM forecast_responses WHERE status = 200
), docs AS (
    SELECT response_id, body AS j FROM served
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), entries AS (
    SELECT response_id, i::INTEGER AS entry_pos, json_extract(j, '$.list[' || i || ']') AS e
    FROM (SELECT response_id, j, unnest(range(json_array_length(j, '$.list')::BIGINT)) AS i
          FROM docs WHERE json_type(j, '$.list') = 'ARRAY')
)
SELECT response_id, entry_pos,
       CASE WHEN json_type(e, '$.weather') = 'ARRAY' THEN json_array_length(e, '$.weather')::INTEGER END AS n_conditions,
       CASE WHEN json_type(e, '$.weather[0].id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND json_extract(e, '$.weather[0].id')::DOUBLE = floor(json_extract(e, '$.weather[0].id')::DOUBLE)
            THEN json_extract(e, '$.weather[0].id')::DOUBLE::INTEGER END AS weathercode,
       CASE WHEN json_type(e, '$.weather[0].main') = 'VARCHAR' THEN json_extract_string(e, '$.weather[0].main') END AS weather_main,
       CASE WHEN json_type(e, '$.weather[0].description') = 'VARCHAR' THEN json_extract_string(e, '$.weather[0].description') END AS weather_description,
       CASE WHEN json_type(e, '$.weather[0].icon') = 'VARCHAR' THEN json_extract_string(e, '$.weather[0].icon') END AS weather_icon
FROM entries
