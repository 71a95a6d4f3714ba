-- Problems of the rule and backfill tables.
WITH r AS (SELECT DISTINCT fips, new_fips FROM unit_rules),
f AS (SELECT DISTINCT fips, year FROM {{clean_annual_facts}})
SELECT DISTINCT 'chain' AS kind, fips, CAST(NULL AS VARCHAR) AS year
FROM r WHERE fips IN (SELECT new_fips FROM r)
UNION ALL
SELECT DISTINCT 'target_unobserved', new_fips, NULL
FROM r WHERE new_fips NOT IN (SELECT fips FROM f)
UNION ALL
SELECT DISTINCT 'reversed_range', fips, NULL FROM backfill_ranges WHERE first_year > last_year
UNION ALL
SELECT DISTINCT 'backfill_overlap', b.fips, b.year
FROM {{backfill_keys}} b JOIN f ON f.fips = b.fips AND f.year = b.year
