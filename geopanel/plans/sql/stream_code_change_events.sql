-- Codes with a fact row in a year but not the year before, or the reverse.
WITH f AS (SELECT DISTINCT fips, CAST(year AS INTEGER) AS y FROM {{clean_annual_facts}}),
codes AS (SELECT DISTINCT fips FROM f),
grid AS (SELECT c.fips, r.range AS y FROM codes c, range(1984, 2010) r),
flags AS (
  SELECT g.fips, g.y,
         EXISTS (SELECT 1 FROM f WHERE f.fips = g.fips AND f.y = g.y) AS now,
         EXISTS (SELECT 1 FROM f WHERE f.fips = g.fips AND f.y = g.y - 1) AS before
  FROM grid g
)
SELECT fips, CAST(y AS VARCHAR) AS year,
       CASE WHEN now THEN 'appears' ELSE 'disappears' END AS event
FROM flags WHERE now <> before
