-- Observed keys remapped, plus backfill cells, each key once.
SELECT DISTINCT fips, year, new_fips
FROM (
  SELECT * FROM {{remap_units}}
  UNION ALL
  SELECT * FROM {{backfill_keys}}
)
