-- Sunrise and sunset of each valid document as UTC date-time text.
WITH served AS (
    SELECT DISTINCT response_id, body FROM forecast_responses WHERE status = 200
), docs AS (
    SELECT response_id, body AS j FROM served
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT response_id,
       CASE WHEN json_type(j, '$.city.sunrise') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN strftime(make_timestamp(json_extract(j, '$.city.sunrise')::DOUBLE::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS sunrise,
       CASE WHEN json_type(j, '$.city.sunset') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN strftime(make_timestamp(json_extract(j, '$.city.sunset')::DOUBLE::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S') END AS sunset
FROM docs
