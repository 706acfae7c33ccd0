-- Well-formed data lines of the full stage files: file, line and first three fields.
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
)
SELECT file_name, line_no, vals[1] AS city, vals[2] AS date, vals[3] AS hour
FROM unquoted WHERE NOT _corrupt
