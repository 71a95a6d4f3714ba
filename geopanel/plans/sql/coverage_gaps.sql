-- Maximal runs of missing years per code, by brute force over all years.
WITH f AS (SELECT DISTINCT fips, CAST(year AS INTEGER) AS y FROM {{clean_annual_facts}}),
codes AS (SELECT fips, CAST(count(*) AS INTEGER) AS n FROM f GROUP BY fips),
grid AS (SELECT c.fips, c.n, r.range AS y FROM codes c, range(1983, 2010) r),
missing AS (
  SELECT g.fips, g.n, g.y FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.fips = g.fips AND f.y = g.y)
),
runs AS (SELECT fips, n, y, y - row_number() OVER (PARTITION BY fips ORDER BY y) AS grp FROM missing)
SELECT fips, CAST(min(y) AS INTEGER) AS first, CAST(max(y) AS INTEGER) AS last,
       CASE WHEN min(y) = 1983 THEN 'leading' WHEN max(y) = 2009 THEN 'trailing'
            ELSE 'interior' END AS kind,
       n AS years_observed
FROM runs GROUP BY fips, n, grp
