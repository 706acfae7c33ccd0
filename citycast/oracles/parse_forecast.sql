-- One row per served response: JSON validity, entry count and typed city fields.
WITH served AS (
    SELECT DISTINCT response_id, body FROM forecast_responses WHERE status = 200
), docs AS (
    SELECT response_id,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid_json,
           body
    FROM served
), parsed AS (
    SELECT response_id, valid_json, CASE WHEN valid_json THEN body END AS j FROM docs
)
SELECT response_id, valid_json,
       CASE WHEN json_type(j, '$.list') = 'ARRAY' THEN json_array_length(j, '$.list')::INTEGER END AS n_entries,
       CASE WHEN json_type(j, '$.city.name') = 'VARCHAR' THEN json_extract_string(j, '$.city.name') END AS city_name,
       CASE WHEN json_type(j, '$.city.country') = 'VARCHAR' THEN json_extract_string(j, '$.city.country') END AS country,
       CASE WHEN json_type(j, '$.city.coord.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.city.coord.lat')::DOUBLE END AS latitude,
       CASE WHEN json_type(j, '$.city.coord.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.city.coord.lon')::DOUBLE END AS longitude,
       CASE WHEN json_type(j, '$.city.sunrise') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.city.sunrise')::DOUBLE::BIGINT END AS sunrise,
       CASE WHEN json_type(j, '$.city.sunset') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.city.sunset')::DOUBLE::BIGINT END AS sunset
FROM parsed
