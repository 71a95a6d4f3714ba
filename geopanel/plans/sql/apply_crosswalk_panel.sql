-- Facts re-keyed through the crosswalk, summed per (year, stable code).
WITH x AS (SELECT * FROM {{build_unit_crosswalk}}),
f AS (
  SELECT fips, year,
         CAST(round_even(CAST(estabs AS DECIMAL(38, 18)), 0) AS BIGINT) AS estabs,
         CAST(round_even(CAST(emp AS DECIMAL(38, 18)), 0) AS BIGINT) AS emp,
         CAST(round_even(CAST(tot_wages AS DECIMAL(38, 18)), 0) AS BIGINT) AS tot_wages
  FROM {{clean_annual_facts}}
),
s AS (
  SELECT x.year, x.new_fips AS fips,
         CAST(coalesce(sum(f.estabs), 0) AS BIGINT) AS estabs,
         CAST(coalesce(sum(f.emp), 0) AS BIGINT) AS emp,
         CAST(coalesce(sum(f.tot_wages), 0) AS BIGINT) AS tot_wages
  FROM x LEFT JOIN f ON f.fips = x.fips AND f.year = x.year
  GROUP BY x.year, x.new_fips
)
SELECT year, fips, estabs, emp, tot_wages,
       round_even(CAST(tot_wages AS DOUBLE) / nullif(emp, 0), 0) AS avg_annual_pay
FROM s
