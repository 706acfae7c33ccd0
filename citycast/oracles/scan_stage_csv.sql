-- Rows of every basic stage file by position, all text, with wrong-shaped lines flagged corrupt.
WITH lines AS (
    SELECT file_name, (i + 1)::INTEGER AS line_no, parts[i + 1] AS line
    FROM (SELECT file_name, string_split_regex(content, '\r?\n') AS parts FROM stage_files
          WHERE layout = 'basic'),
         LATERAL (SELECT unnest(range(len(parts)::BIGINT)) AS i)
), data_lines AS (
    SELECT * FROM lines WHERE line_no > 1 AND line <> ''
), fields AS (
    SELECT file_name, line_no,
           regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS well_formed,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
    FROM data_lines
), flagged AS (
    SELECT file_name, line_no, NOT well_formed OR len(raw) <> 7 AS _corrupt, raw FROM fields
), unquoted AS (
    SELECT file_name, line_no, _corrupt,
           list_transform(raw, lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS vals
    FROM flagged
)
SELECT file_name, line_no, _corrupt,
       CASE WHEN NOT _corrupt THEN nullif(vals[1], '') END AS city,
       CASE WHEN NOT _corrupt THEN nullif(vals[2], '') END AS date,
       CASE WHEN NOT _corrupt THEN nullif(vals[3], '') END AS hour,
       CASE WHEN NOT _corrupt THEN nullif(vals[4], '') END AS temperature,
       CASE WHEN NOT _corrupt THEN nullif(vals[5], '') END AS windspeed,
       CASE WHEN NOT _corrupt THEN nullif(vals[6], '') END AS winddirection,
       CASE WHEN NOT _corrupt THEN nullif(vals[7], '') END AS weathercode
FROM unquoted
