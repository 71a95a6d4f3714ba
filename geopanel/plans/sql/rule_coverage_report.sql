-- Per distinct rule, years of 1983-2009 with data, with only a backfill row, or with neither.
WITH r AS (SELECT DISTINCT fips, new_fips FROM unit_rules),
y AS (SELECT CAST(range AS VARCHAR) AS year FROM range(1983, 2010)),
f AS (SELECT DISTINCT fips, year FROM {{clean_annual_facts}}),
b AS (SELECT DISTINCT fips, year FROM {{backfill_keys}}),
cells AS (
  SELECT r.fips, r.new_fips, y.year,
         EXISTS (SELECT 1 FROM f WHERE f.fips = r.fips AND f.year = y.year) AS obs,
         EXISTS (SELECT 1 FROM b WHERE b.fips = r.fips AND b.year = y.year) AS bf
  FROM r, y
)
SELECT fips, new_fips,
       CAST(count(*) FILTER (WHERE obs) AS INTEGER) AS years_observed,
       CAST(count(*) FILTER (WHERE bf AND NOT obs) AS INTEGER) AS years_backfilled,
       CAST(count(*) FILTER (WHERE NOT obs AND NOT bf) AS INTEGER) AS years_uncovered,
       min(year) FILTER (WHERE obs) AS first_observed,
       max(year) FILTER (WHERE obs) AS last_observed
FROM cells GROUP BY fips, new_fips
