-- Whole-document check of served responses with the core keys, count 5.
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
SELECT response_id, reason IS NULL AS accepted, CASE WHEN reason IS NULL THEN n_kept ELSE 0 END::INTEGER AS kept FROM doc_outcomes
