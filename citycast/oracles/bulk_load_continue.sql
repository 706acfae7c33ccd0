-- Every data line of the full stage files, with whether it loads.
WITH lines AS (
    SELECT file_name, (i + 1)::INTEGER AS line_no, parts[i + 1] AS line
    FROM (SELECT file_name, string_split_regex(content, '\r?\n') AS parts FROM stage_files
          WHERE layout = 'full'),
         LATERAL (SELECT unnest(range(len(parts)::BIGINT)) AS i)
), data_lines AS (
    SELECT * FROM lines WHERE line_no > 1 AND line <> ''
), unquoted AS (
    SELECT file_name, line_no,
           NOT regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
           OR len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)) <> 28 AS _corrupt,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                          lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS vals
    FROM data_lines
), typed AS (
    SELECT file_name, line_no, _corrupt,
           (CASE WHEN NOT _corrupt THEN vals[1] END) AS city,
           (CASE WHEN NOT _corrupt THEN vals[2] END) AS date,
           (CASE WHEN NOT _corrupt THEN vals[3] END) AS hour,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[4] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[4] END)::DOUBLE END AS temperature,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[5] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[5] END)::DOUBLE END AS feels_like,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[6] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[6] END)::DOUBLE END AS temp_min,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[7] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[7] END)::DOUBLE END AS temp_max,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[8] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[8] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[8] END), '^[+-]?\d+') AS INTEGER) END AS pressure,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[9] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[9] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[9] END), '^[+-]?\d+') AS INTEGER) END AS sea_level,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[10] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[10] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[10] END), '^[+-]?\d+') AS INTEGER) END AS grnd_level,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[11] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[11] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[11] END), '^[+-]?\d+') AS INTEGER) END AS humidity,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[12] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[12] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[12] END), '^[+-]?\d+') AS INTEGER) END AS weathercode,
           (CASE WHEN NOT _corrupt THEN vals[13] END) AS weather_main,
           (CASE WHEN NOT _corrupt THEN vals[14] END) AS weather_description,
           (CASE WHEN NOT _corrupt THEN vals[15] END) AS weather_icon,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[16] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[16] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[16] END), '^[+-]?\d+') AS INTEGER) END AS clouds_all,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[17] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[17] END)::DOUBLE END AS windspeed,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[18] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[18] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[18] END), '^[+-]?\d+') AS INTEGER) END AS winddirection,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[19] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[19] END)::DOUBLE END AS windgust,
           CASE WHEN (regexp_full_match((CASE WHEN NOT _corrupt THEN vals[20] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[20] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL) THEN try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[20] END), '^[+-]?\d+') AS INTEGER) END AS visibility,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[21] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[21] END)::DOUBLE END AS pop,
           (CASE WHEN NOT _corrupt THEN vals[22] END) AS sys_pod,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[23] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[23] END)::DOUBLE END AS latitude,
           CASE WHEN regexp_full_match((CASE WHEN NOT _corrupt THEN vals[24] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN (CASE WHEN NOT _corrupt THEN vals[24] END)::DOUBLE END AS longitude,
           (CASE WHEN NOT _corrupt THEN vals[25] END) AS country,
           (CASE WHEN NOT _corrupt THEN vals[26] END) AS sunrise,
           (CASE WHEN NOT _corrupt THEN vals[27] END) AS sunset,
           (CASE WHEN NOT _corrupt THEN vals[28] END) AS continent,
           _corrupt OR ((CASE WHEN NOT _corrupt THEN vals[4] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[4] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[5] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[5] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[6] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[6] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[7] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[7] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[8] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[8] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[8] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[9] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[9] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[9] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[10] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[10] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[10] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[11] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[11] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[11] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[12] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[12] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[12] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[16] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[16] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[16] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[17] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[17] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[18] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[18] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[18] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[19] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[19] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[20] END) IS NOT NULL AND NOT coalesce((regexp_full_match((CASE WHEN NOT _corrupt THEN vals[20] END), '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract((CASE WHEN NOT _corrupt THEN vals[20] END), '^[+-]?\d+') AS INTEGER) IS NOT NULL), false)) OR ((CASE WHEN NOT _corrupt THEN vals[21] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[21] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[23] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[23] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) OR ((CASE WHEN NOT _corrupt THEN vals[24] END) IS NOT NULL AND NOT coalesce(regexp_full_match((CASE WHEN NOT _corrupt THEN vals[24] END), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false)) AS bad
    FROM unquoted
)
SELECT file_name, line_no, NOT bad AS loaded FROM typed
