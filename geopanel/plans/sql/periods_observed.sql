-- Distinct years with clean data per code.
SELECT fips, CAST(count(DISTINCT year) AS INTEGER) AS num_years_observed
FROM {{clean_annual_facts}} GROUP BY fips
