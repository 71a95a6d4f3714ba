-- The filled layer: each member boundary with its stable unit's year-2000 value.
WITH r AS (
  SELECT fips, new_fips, round_even(CAST(emp AS DOUBLE) / nullif(estabs, 0), 0) AS avg_size_estabs
  FROM {{reverse_crosswalk}}
),
j AS (
  SELECT s.state || s.county AS fips, r.new_fips, s.name, r.avg_size_estabs, s.geo_id
  FROM county_shapes s JOIN r ON r.fips = s.state || s.county
  WHERE s.state NOT IN ('02', '15', '72')
),
l AS (SELECT list_sort(list_distinct(quantile_cont(avg_size_estabs, [0.2, 0.4, 0.6, 0.8, 1.0]))) AS lim
      FROM j WHERE avg_size_estabs IS NOT NULL)
SELECT j.fips, j.new_fips, j.name, j.avg_size_estabs,
       CASE WHEN j.avg_size_estabs IS NOT NULL
            THEN CAST(len(list_filter(l.lim, lambda b: b < j.avg_size_estabs)) AS INTEGER) END AS class,
       p.geometry
FROM j CROSS JOIN l JOIN {{project_equal_area}} p ON p.geo_id = j.geo_id
