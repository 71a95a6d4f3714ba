-- Headline counts of a crosswalk run.
WITH f AS (SELECT * FROM {{clean_annual_facts}}),
x AS (SELECT * FROM {{build_unit_crosswalk}})
SELECT (SELECT CAST(count(DISTINCT fips) AS BIGINT) FROM f) AS observed_codes,
       (SELECT CAST(count(DISTINCT new_fips) AS BIGINT) FROM x) AS stable_units,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM unit_rules)) AS rules,
       (SELECT CAST(count(*) AS BIGINT) FROM x) AS crosswalk_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM x
        WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.fips = x.fips AND f.year = x.year)) AS backfilled_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM {{apply_crosswalk_panel}}) AS panel_rows
