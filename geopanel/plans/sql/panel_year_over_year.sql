-- Employment change from the previous calendar year per stable unit.
WITH p AS (SELECT * FROM {{apply_crosswalk_panel}})
SELECT c.year, c.fips, c.emp, q.emp AS prev_emp, c.emp - q.emp AS emp_change,
       CASE WHEN q.emp <> 0 THEN 100.0 * (c.emp - q.emp) / q.emp END AS emp_pct_change
FROM p c JOIN p q ON q.fips = c.fips AND CAST(q.year AS INTEGER) = CAST(c.year AS INTEGER) - 1
