-- Observed keys remapped, plus every (rule source, year) the facts lack.
WITH r AS (SELECT DISTINCT fips, new_fips FROM unit_rules),
y AS (SELECT CAST(range AS VARCHAR) AS year FROM range(1983, 2010)),
f AS (SELECT DISTINCT fips, year FROM {{clean_annual_facts}})
SELECT * FROM {{remap_units}}
UNION ALL
SELECT r.fips, y.year, r.new_fips FROM r, y
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.fips = r.fips AND f.year = y.year)
