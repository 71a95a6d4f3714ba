-- Population keys of 1983-2009 with no crosswalk row.
WITH p AS (SELECT DISTINCT * FROM area_population WHERE year BETWEEN 1983 AND 2009),
x AS (SELECT * FROM {{build_unit_crosswalk}})
SELECT fips, CAST(year AS INTEGER) AS year, CAST(sum(population) AS BIGINT) AS population,
       CAST(count(*) AS BIGINT) AS rows
FROM p
WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.fips = p.fips AND x.year = lpad(CAST(p.year AS VARCHAR), 4, '0'))
GROUP BY fips, year
