-- Typed rows of the basic stage files that hold no bad row.
WITH lines AS (
    SELECT file_name, (i + 1)::INTEGER AS line_no, parts[i + 1] AS line
    FROM (SELECT file_name, string_split_regex(content, '\r?\n') AS parts FROM stage_files
          WHERE layout = 'basic'),
         LATERAL (SELECT unnest(range(len(parts)::BIGINT)) AS i)
), data_lines AS (
    SELECT * FROM lines WHERE line_no > 1 AND line <> ''
), unquoted AS (
    SELECT file_name, line_no,
           NOT regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
           OR len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)) <> 7 AS _corrupt,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                          lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS vals
    FROM data_lines
), typed AS (
    SELECT file_name, line_no, _corrupt,
           (CASE WHEN NOT _corrupt THEN vals[1] END) AS city,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[2] END), '\d{4}-\d{2}-\d{2}') AND try_strptime((CASE WHEN NOT _corrupt THEN vals[2] END), '%Y-%m-%d') IS NOT NULL) THEN try_strptime((CASE WHEN NOT _corrupt THEN vals[2] END), '%Y-%m-%d')::DATE END AS date,
           (CASE WHEN NOT _corrupt THEN vals[3] END) AS hour,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[4] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[4] END)::DOUBLE END AS temperature,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[5] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[5] END)::DOUBLE END AS windspeed,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[6] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[6] END)::DOUBLE END AS winddirection,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[7] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[7] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[7] END), '^[+-]?\d+') AS INTEGER) END AS weathercode,
           _corrupt OR ((CASE WHEN NOT _corrupt THEN vals[2] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[2] END), '\d{4}-\d{2}-\d{2}') AND try_strptime((CASE WHEN NOT _corrupt THEN vals[2] END), '%Y-%m-%d') IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[4] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[4] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[5] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[5] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[6] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[6] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[7] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[7] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[7] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) AS bad
    FROM unquoted
)
SELECT file_name, line_no, city, date, hour, temperature, windspeed, winddirection, weathercode FROM typed
WHERE file_name NOT IN (SELECT file_name FROM typed WHERE bad)
