-- Forecast slots (city, country, date, hour) present in more than one full row.
WITH ff AS (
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
                THEN least(json_array_length(CASE WHEN valid_json THEN body END, '$.list'), 40) END AS n_kept
    FROM docs
), entries AS (
    SELECT response_id, json_extract(j, '$.list[' || i || ']') AS e
    FROM (SELECT response_id, j, unnest(range(n_kept::BIGINT)) AS i FROM parsed WHERE n_kept > 0)
), entry_checks AS (
    SELECT response_id,
           bool_and(coalesce(json_type(e, '$.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)) AS times_ok,
           bool_and(coalesce(json_extract(e, '$.main.temp') IS NOT NULL AND json_extract(e, '$.wind.speed') IS NOT NULL AND json_extract(e, '$.wind.deg') IS NOT NULL AND json_extract(e, '$.weather[0].id') IS NOT NULL AND json_extract(e, '$.main.feels_like') IS NOT NULL AND json_extract(e, '$.main.temp_min') IS NOT NULL AND json_extract(e, '$.main.temp_max') IS NOT NULL AND json_extract(e, '$.main.pressure') IS NOT NULL AND json_extract(e, '$.main.sea_level') IS NOT NULL AND json_extract(e, '$.main.grnd_level') IS NOT NULL AND json_extract(e, '$.main.humidity') IS NOT NULL AND json_extract(e, '$.weather[0].main') IS NOT NULL AND json_extract(e, '$.weather[0].description') IS NOT NULL AND json_extract(e, '$.weather[0].icon') IS NOT NULL AND json_extract(e, '$.clouds.all') IS NOT NULL AND json_extract(e, '$.wind.gust') IS NOT NULL AND json_extract(e, '$.visibility') IS NOT NULL AND json_extract(e, '$.pop') IS NOT NULL AND json_extract(e, '$.sys.pod') IS NOT NULL, false)) AS fields_ok
    FROM entries GROUP BY response_id
), doc_outcomes AS (
    SELECT p.response_id, p.city, p.run_date, p.n_kept,
           CASE WHEN NOT p.valid_json THEN 'invalid_json'
                WHEN p.n_kept IS NULL THEN 'no_list'
                WHEN p.n_kept > 0 AND NOT (c.times_ok AND coalesce(json_type(j, '$.city.sunrise') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(j, '$.city.sunset') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)) THEN 'null_time'
                WHEN p.n_kept > 0 AND NOT (c.fields_ok AND coalesce(json_extract(j, '$.city.country') IS NOT NULL AND json_extract(j, '$.city.coord.lat') IS NOT NULL AND json_extract(j, '$.city.coord.lon') IS NOT NULL, false)) THEN 'missing_field'
           END AS reason
    FROM parsed p LEFT JOIN entry_checks c USING (response_id)
), ranked AS (
    SELECT cca2, continent, row_number() OVER (PARTITION BY cca2 ORDER BY row_pos) AS rank_in_code
    FROM continent_codes WHERE cca2 IS NOT NULL
), first_rows AS (
    SELECT cca2, continent, true AS matched FROM ranked WHERE rank_in_code = 1
), kept_entries AS (
    SELECT response_id, city, i::INTEGER AS entry_pos, j,
           json_extract(j, '$.list[' || i || ']') AS e,
           json_extract(j, '$.list[' || i || '].dt')::DOUBLE::BIGINT AS dt,
           CASE WHEN json_type(j, '$.city.country') = 'VARCHAR' THEN json_extract_string(j, '$.city.country') END AS country
    FROM (SELECT v.response_id, v.city, p.j, unnest(range(v.n_kept::BIGINT)) AS i
          FROM doc_outcomes v JOIN parsed p USING (response_id)
          WHERE v.reason IS NULL AND v.n_kept > 0)
)
SELECT e.response_id,
       e.entry_pos,
       e.city,
       strftime(make_timestamp(e.dt * 1000000), '%Y-%m-%d') AS date,
       strftime(make_timestamp(e.dt * 1000000), '%H:%M:%S') AS hour,
       CASE WHEN json_type(e.e, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.main.temp')::DOUBLE END AS temperature,
       CASE WHEN json_type(e.e, '$.main.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.main.feels_like')::DOUBLE END AS feels_like,
       CASE WHEN json_type(e.e, '$.main.temp_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.main.temp_min')::DOUBLE END AS temp_min,
       CASE WHEN json_type(e.e, '$.main.temp_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.main.temp_max')::DOUBLE END AS temp_max,
       CASE WHEN json_type(e.e, '$.main.pressure') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(e.e, '$.main.pressure')::DOUBLE = floor(json_extract(e.e, '$.main.pressure')::DOUBLE) THEN json_extract(e.e, '$.main.pressure')::DOUBLE::INTEGER END AS pressure,
       CASE WHEN json_type(e.e, '$.main.sea_level') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(e.e, '$.main.sea_level')::DOUBLE = floor(json_extract(e.e, '$.main.sea_level')::DOUBLE) THEN json_extract(e.e, '$.main.sea_level')::DOUBLE::INTEGER END AS sea_level,
       CASE WHEN json_type(e.e, '$.main.grnd_level') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(e.e, '$.main.grnd_level')::DOUBLE = floor(json_extract(e.e, '$.main.grnd_level')::DOUBLE) THEN json_extract(e.e, '$.main.grnd_level')::DOUBLE::INTEGER END AS grnd_level,
       CASE WHEN json_type(e.e, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(e.e, '$.main.humidity')::DOUBLE = floor(json_extract(e.e, '$.main.humidity')::DOUBLE) THEN json_extract(e.e, '$.main.humidity')::DOUBLE::INTEGER END AS humidity,
       CASE WHEN json_type(e.e, '$.weather[0].id') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(e.e, '$.weather[0].id')::DOUBLE = floor(json_extract(e.e, '$.weather[0].id')::DOUBLE) THEN json_extract(e.e, '$.weather[0].id')::DOUBLE::INTEGER END AS weathercode,
       CASE WHEN json_type(e.e, '$.weather[0].main') = 'VARCHAR' THEN json_extract_string(e.e, '$.weather[0].main') END AS weather_main,
       CASE WHEN json_type(e.e, '$.weather[0].description') = 'VARCHAR' THEN json_extract_string(e.e, '$.weather[0].description') END AS weather_description,
       CASE WHEN json_type(e.e, '$.weather[0].icon') = 'VARCHAR' THEN json_extract_string(e.e, '$.weather[0].icon') END AS weather_icon,
       CASE WHEN json_type(e.e, '$.clouds.all') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(e.e, '$.clouds.all')::DOUBLE = floor(json_extract(e.e, '$.clouds.all')::DOUBLE) THEN json_extract(e.e, '$.clouds.all')::DOUBLE::INTEGER END AS clouds_all,
       CASE WHEN json_type(e.e, '$.wind.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.wind.speed')::DOUBLE END AS windspeed,
       CASE WHEN json_type(e.e, '$.wind.deg') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(e.e, '$.wind.deg')::DOUBLE = floor(json_extract(e.e, '$.wind.deg')::DOUBLE) THEN json_extract(e.e, '$.wind.deg')::DOUBLE::INTEGER END AS winddirection,
       CASE WHEN json_type(e.e, '$.wind.gust') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.wind.gust')::DOUBLE END AS windgust,
       CASE WHEN json_type(e.e, '$.visibility') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(e.e, '$.visibility')::DOUBLE = floor(json_extract(e.e, '$.visibility')::DOUBLE) THEN json_extract(e.e, '$.visibility')::DOUBLE::INTEGER END AS visibility,
       CASE WHEN json_type(e.e, '$.pop') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.e, '$.pop')::DOUBLE END AS pop,
       CASE WHEN json_type(e.e, '$.sys.pod') = 'VARCHAR' THEN json_extract_string(e.e, '$.sys.pod') END AS sys_pod,
       CASE WHEN json_type(e.j, '$.city.coord.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.j, '$.city.coord.lat')::DOUBLE END AS latitude,
       CASE WHEN json_type(e.j, '$.city.coord.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e.j, '$.city.coord.lon')::DOUBLE END AS longitude,
       e.country,
       CASE WHEN json_type(e.j, '$.city.sunrise') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN strftime(make_timestamp(json_extract(e.j, '$.city.sunrise')::DOUBLE::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS sunrise,
       CASE WHEN json_type(e.j, '$.city.sunset') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN strftime(make_timestamp(json_extract(e.j, '$.city.sunset')::DOUBLE::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS sunset,
       CASE WHEN f.matched THEN f.continent ELSE 'unknown' END AS continent
FROM kept_entries e LEFT JOIN first_rows f ON e.country = f.cca2
), runs AS (SELECT DISTINCT response_id, run_date FROM forecast_responses)
SELECT city, country, date, hour, count(*) AS n_rows, count(DISTINCT ff.response_id) AS n_responses,
       count(DISTINCT run_date) AS n_runs
FROM ff JOIN runs USING (response_id)
GROUP BY city, country, date, hour HAVING count(*) > 1
