-- Jobs per 1,000 residents where both series have the key.
SELECT p.year, p.fips, p.emp, q.population,
       CASE WHEN q.population <> 0 THEN 1000.0 * p.emp / q.population END AS emp_per_1000
FROM {{apply_crosswalk_panel}} p JOIN {{population_panel}} q ON p.year = q.year AND p.fips = q.fips
