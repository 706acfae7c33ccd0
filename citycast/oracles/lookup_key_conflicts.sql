-- Keys listed more than once in either continent lookup.
WITH keyed AS (
    SELECT 'code' AS lookup, cca2 AS key, row_pos, continent FROM continent_codes WHERE cca2 IS NOT NULL
    UNION ALL
    SELECT 'name', country, row_pos, continent FROM continent_names WHERE country IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lookup, key ORDER BY row_pos) AS rank_in_key FROM keyed
)
SELECT lookup, key, count(*) AS n_rows, count(DISTINCT continent) AS n_continents,
       max(CASE WHEN rank_in_key = 1 THEN continent END) AS first_continent
FROM ranked GROUP BY lookup, key HAVING count(*) > 1
