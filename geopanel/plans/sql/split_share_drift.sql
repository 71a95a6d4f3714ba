-- Members' jobs against the later total times their earlier share, over all pairs of years.
WITH member AS (
  SELECT new_fips, f.fips, f.year::INT AS y, sum(round_even(f.emp::DOUBLE, 0)) AS emp
  FROM {{clean_annual_facts}} f JOIN {{build_unit_crosswalk}} c ON c.fips = f.fips AND c.year = f.year
  WHERE f.emp IS NOT NULL AND f.year BETWEEN '1983' AND '2009' GROUP BY ALL
),
unit AS (
  SELECT new_fips, y, list_sort(list(fips)) AS codes, sum(emp) AS total FROM member GROUP BY ALL
  HAVING count(*) > 1 AND sum(emp) > 0
),
pair AS (
  SELECT a.new_fips, a.y AS y1, b.y AS y2, a.total AS t1, b.total AS t2
  FROM unit a JOIN unit b ON a.new_fips = b.new_fips AND a.codes = b.codes AND a.y < b.y
)
SELECT p.new_fips AS fips, y2 - y1 AS years_apart, count(DISTINCT y1) AS pairs,
       sum(abs(t2 * m1.emp / t1 - m2.emp)) / sum(m2.emp) AS error
FROM pair p JOIN member m1 ON m1.new_fips = p.new_fips AND m1.y = y1
JOIN member m2 ON m2.new_fips = p.new_fips AND m2.y = y2 AND m2.fips = m1.fips
GROUP BY ALL
