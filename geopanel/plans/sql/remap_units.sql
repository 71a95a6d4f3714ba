-- Observed keys mapped one hop by the distinct rules.
SELECT DISTINCT f.fips, f.year, coalesce(r.new_fips, f.fips) AS new_fips
FROM {{clean_annual_facts}} f
LEFT JOIN (SELECT DISTINCT fips, new_fips FROM unit_rules) r ON r.fips = f.fips
