-- One ten-column row per kept entry of each document the core check accepts, count 5.
WITH served AS (
    SELECT DISTINCT response_id, city, run_date, body FROM forecast_responses WHERE status = 200
), docs AS (
    SELECT response_id, city, run_date,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid_json,
           body
    FROM served
), parsed AS (
    SELECT response_id, city, run_date, valid_json, CASE WHEN valid_json THEN body END AS j,
           CASE WHEN valid_json AND json_type(CASE WHEN valid_json THEN body END, '$.list') = 'ARRAY'
                THEN least(json_array_length(CASE WHEN valid_json THEN body END, '$.list'), 5) END AS n_kept
    FROM docs
), entries AS (
    SELECT response_id, json_extract(j, '$.list[' || i || ']') AS e
    FROM (SELECT response_id, j, unnest(range(n_kept::BIGINT)) AS i FROM parsed WHERE n_kept > 0)
), entry_checks AS (
    SELECT response_id,
           bool_and(coalesce(json_type(e, '$.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)) AS times_ok,
           bool_and(coalesce(json_extract(e, '$.main.temp') IS NOT NULL AND json_extract(e, '$.wind.speed') IS NOT NULL AND json_extract(e, '$.wind.deg') IS NOT NULL AND json_extract(e, '$.weather[0].id') IS NOT NULL, false)) AS fields_ok
    FROM entries GROUP BY response_id
), doc_outcomes AS (
    SELECT p.response_id, p.city, p.run_date, p.n_kept,
           CASE WHEN NOT p.valid_json THEN 'invalid_json'
                WHEN p.n_kept IS NULL THEN 'no_list'
                WHEN p.n_kept > 0 AND NOT (c.times_ok AND coalesce(true, false)) THEN 'null_time'
                WHEN p.n_kept > 0 AND NOT (c.fields_ok AND coalesce(json_extract(j, '$.city.country') IS NOT NULL AND json_extract(j, '$.city.coord.lat') IS NOT NULL AND json_extract(j, '$.city.coord.lon') IS NOT NULL, false)) THEN 'missing_field'
           END AS reason
    FROM parsed p LEFT JOIN entry_checks c USING (response_id)
)
SELECT e.response_id, e.entry_pos, e.city,
       strftime(make_timestamp(e.dt * 1000000), '%Y-%m-%d') AS date,
       strftime(make_timestamp(e.dt * 1000000), '%H:%M:%S') AS hour,
       CASE WHEN json_type(e.e, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.main.temp')::DOUBLE END AS temperature,
       CASE WHEN json_type(e.e, '$.wind.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.wind.speed')::DOUBLE END AS windspeed,
       CASE WHEN json_type(e.e, '$.wind.deg') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.wind.deg')::DOUBLE END AS winddirection,
       CASE WHEN json_type(e.e, '$.weather[0].id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND json_extract(e.e, '$.weather[0].id')::DOUBLE = floor(json_extract(e.e, '$.weather[0].id')::DOUBLE)
            THEN json_extract(e.e, '$.weather[0].id')::DOUBLE::INTEGER END AS weathercode,
       CASE WHEN json_type(e.j, '$.city.coord.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.j, '$.city.coord.lat')::DOUBLE END AS latitude,
       CASE WHEN json_type(e.j, '$.city.coord.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.j, '$.city.coord.lon')::DOUBLE END AS longitude,
       CASE WHEN json_type(e.j, '$.city.country') = 'VARCHAR' THEN json_extract_string(e.j, '$.city.country') END AS country
FROM (
    SELECT response_id, city, i::INTEGER AS entry_pos, j,
           json_extract(j, '$.list[' || i || ']') AS e,
           json_extract(j, '$.list[' || i || '].dt')::DOUBLE::BIGINT AS dt
    FROM (SELECT v.response_id, v.city, p.j, unnest(range(v.n_kept::BIGINT)) AS i
          FROM doc_outcomes v JOIN parsed p USING (response_id)
          WHERE v.reason IS NULL AND v.n_kept > 0)
) e
