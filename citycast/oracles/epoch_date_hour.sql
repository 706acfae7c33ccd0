-- Every entry's dt of valid documents with a list, as UTC date and time of day.
WITH served AS (
    SELECT DISTINCT response_id, body FROM forecast_responses WHERE status = 200
), docs AS (
    SELECT response_id, body AS j FROM served
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), entries AS (
    SELECT response_id, i::INTEGER AS entry_pos, json_extract(j, '$.list[' || i || ']') AS e
    FROM (SELECT response_id, j, unnest(range(json_array_length(j, '$.list')::BIGINT)) AS i
          FROM docs WHERE json_type(j, '$.list') = 'ARRAY')
), times AS (
    SELECT response_id, entry_pos,
           CASE WHEN json_type(e, '$.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(e, '$.dt')::DOUBLE::BIGINT END AS dt
    FROM entries
)
SELECT response_id, entry_pos, dt,
       strftime(make_timestamp(dt * 1000000), '%Y-%m-%d') AS date,
       strftime(make_timestamp(dt * 1000000), '%H:%M:%S') AS hour
FROM times
