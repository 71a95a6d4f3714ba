-- Each non-reversed backfill range expanded to one row per year.
SELECT DISTINCT fips, lpad(CAST(y AS VARCHAR), 4, '0') AS year, new_fips
FROM (
  SELECT fips, new_fips, unnest(generate_series(first_year, last_year)) AS y
  FROM backfill_ranges
  WHERE first_year <= last_year
)
