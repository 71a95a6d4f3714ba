-- Ten stable units with the largest employment growth from 1983 to 2009.
WITH p AS (SELECT * FROM {{apply_crosswalk_panel}}),
g AS (
  SELECT a.fips, a.emp AS emp_1983, b.emp AS emp_2009,
         CAST(b.emp AS DOUBLE) / a.emp - 1 AS growth
  FROM p a JOIN p b ON a.fips = b.fips
  WHERE a.year = '1983' AND b.year = '2009' AND a.emp > 0
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, fips) AS INTEGER) AS rank,
       fips, emp_1983, emp_2009, growth
FROM g ORDER BY growth DESC, fips LIMIT 10
