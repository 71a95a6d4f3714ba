-- Panel employment and mapped population side by side.
WITH p AS (SELECT year, fips, emp FROM {{apply_crosswalk_panel}}),
q AS (SELECT year, fips, population FROM {{population_panel}})
SELECT coalesce(p.year, q.year) AS year, coalesce(p.fips, q.fips) AS fips, p.emp, q.population
FROM p FULL OUTER JOIN q ON p.year = q.year AND p.fips = q.fips
