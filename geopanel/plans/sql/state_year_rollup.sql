-- Panel sums per (year, state) plus an all-states row per year.
WITH p AS (SELECT *, substr(fips, 1, 2) AS state FROM {{apply_crosswalk_panel}})
SELECT year, state, CAST(sum(estabs) AS BIGINT) AS estabs, CAST(sum(emp) AS BIGINT) AS emp,
       CAST(sum(tot_wages) AS BIGINT) AS tot_wages
FROM p GROUP BY year, state
UNION ALL
SELECT year, NULL AS state, CAST(sum(estabs) AS BIGINT), CAST(sum(emp) AS BIGINT),
       CAST(sum(tot_wages) AS BIGINT)
FROM p GROUP BY year
