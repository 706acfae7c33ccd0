-- Per stage file: data rows, rows bad under its layout's rules, and rows each load policy loads.
WITH lines AS (
    SELECT file_name, layout, (i + 1)::INTEGER AS line_no, parts[i + 1] AS line
    FROM (SELECT file_name, layout, string_split_regex(content, '\r?\n') AS parts FROM stage_files),
         LATERAL (SELECT unnest(range(len(parts)::BIGINT)) AS i)
), data_lines AS (
    SELECT * FROM lines WHERE line_no > 1 AND line <> ''
), unquoted AS (
    SELECT file_name, layout,
           regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS well_formed,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                          lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS vals
    FROM data_lines
), line_flags AS (
    SELECT file_name, NOT well_formed OR len(vals) <> 7 OR ((nullif(vals[2], '') IS NOT NULL AND NOT (regexp_full_match(vals[2], '\d{4}-\d{2}-\d{2}') AND try_strptime(vals[2], '%Y-%m-%d') IS NOT NULL)) OR (nullif(vals[4], '') IS NOT NULL AND NOT regexp_full_match(vals[4], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[5], '') IS NOT NULL AND NOT regexp_full_match(vals[5], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[6], '') IS NOT NULL AND NOT regexp_full_match(vals[6], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[7], '') IS NOT NULL AND NOT (regexp_full_match(vals[7], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[7], '^[+-]?\d+') AS INTEGER) IS NOT NULL))) AS bad
    FROM unquoted WHERE layout = 'basic'
    UNION ALL
    SELECT file_name, NOT well_formed OR len(vals) <> 9 OR ((nullif(vals[2], '') IS NOT NULL AND NOT (regexp_full_match(vals[2], '\d{4}-\d{2}-\d{2}') AND try_strptime(vals[2], '%Y-%m-%d') IS NOT NULL)) OR (nullif(vals[4], '') IS NOT NULL AND NOT regexp_full_match(vals[4], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[5], '') IS NOT NULL AND NOT regexp_full_match(vals[5], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[6], '') IS NOT NULL AND NOT regexp_full_match(vals[6], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[7], '') IS NOT NULL AND NOT (regexp_full_match(vals[7], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[7], '^[+-]?\d+') AS INTEGER) IS NOT NULL))) AS bad
    FROM unquoted WHERE layout = 'enriched'
    UNION ALL
    SELECT file_name, NOT well_formed OR len(vals) <> 28 OR ((nullif(vals[4], '') IS NOT NULL AND NOT regexp_full_match(vals[4], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[5], '') IS NOT NULL AND NOT regexp_full_match(vals[5], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[6], '') IS NOT NULL AND NOT regexp_full_match(vals[6], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[7], '') IS NOT NULL AND NOT regexp_full_match(vals[7], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[8], '') IS NOT NULL AND NOT (regexp_full_match(vals[8], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[8], '^[+-]?\d+') AS INTEGER) IS NOT NULL)) OR (nullif(vals[9], '') IS NOT NULL AND NOT (regexp_full_match(vals[9], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[9], '^[+-]?\d+') AS INTEGER) IS NOT NULL)) OR (nullif(vals[10], '') IS NOT NULL AND NOT (regexp_full_match(vals[10], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[10], '^[+-]?\d+') AS INTEGER) IS NOT NULL)) OR (nullif(vals[11], '') IS NOT NULL AND NOT (regexp_full_match(vals[11], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[11], '^[+-]?\d+') AS INTEGER) IS NOT NULL)) OR (nullif(vals[12], '') IS NOT NULL AND NOT (regexp_full_match(vals[12], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[12], '^[+-]?\d+') AS INTEGER) IS NOT NULL)) OR (nullif(vals[16], '') IS NOT NULL AND NOT (regexp_full_match(vals[16], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[16], '^[+-]?\d+') AS INTEGER) IS NOT NULL)) OR (nullif(vals[17], '') IS NOT NULL AND NOT regexp_full_match(vals[17], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[18], '') IS NOT NULL AND NOT (regexp_full_match(vals[18], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[18], '^[+-]?\d+') AS INTEGER) IS NOT NULL)) OR (nullif(vals[19], '') IS NOT NULL AND NOT regexp_full_match(vals[19], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[20], '') IS NOT NULL AND NOT (regexp_full_match(vals[20], '[+-]?\d+(\.0*)?') AND try_cast(regexp_extract(vals[20], '^[+-]?\d+') AS INTEGER) IS NOT NULL)) OR (nullif(vals[21], '') IS NOT NULL AND NOT regexp_full_match(vals[21], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[23], '') IS NOT NULL AND NOT regexp_full_match(vals[23], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) OR (nullif(vals[24], '') IS NOT NULL AND NOT regexp_full_match(vals[24], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))) AS bad
    FROM unquoted WHERE layout = 'full'
), per_file AS (
    SELECT file_name, count(*) AS data_rows, count(*) FILTER (WHERE bad) AS bad_rows
    FROM line_flags GROUP BY file_name
)
SELECT s.file_name, s.layout, coalesce(p.data_rows, 0) AS data_rows, coalesce(p.bad_rows, 0) AS bad_rows,
       CASE WHEN coalesce(p.bad_rows, 0) > 0 THEN 0 ELSE coalesce(p.data_rows, 0) END AS loaded_skip_file,
       coalesce(p.data_rows, 0) - coalesce(p.bad_rows, 0) AS loaded_continue
FROM stage_files s LEFT JOIN per_file p USING (file_name)
