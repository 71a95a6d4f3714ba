-- Per year: rows, rows minus distinct rows over all columns, keys with several versions.
WITH d AS (SELECT year, count(*) AS n FROM (SELECT DISTINCT * FROM qcew_annual) GROUP BY year),
r AS (SELECT year, count(*) AS n FROM qcew_annual GROUP BY year),
v AS (
  SELECT year, count(*) AS n FROM (
    SELECT year FROM qcew_annual
    GROUP BY area_fips, own_code, industry_code, agglvl_code, size_code, year, qtr
    HAVING count(DISTINCT loaded_at) > 1)
  GROUP BY year
)
SELECT r.year, CAST(r.n AS BIGINT) AS rows, CAST(r.n - d.n AS BIGINT) AS repeated_rows,
       CAST(coalesce(v.n, 0) AS BIGINT) AS revised_keys
FROM r JOIN d ON d.year = r.year LEFT JOIN v ON v.year = r.year
