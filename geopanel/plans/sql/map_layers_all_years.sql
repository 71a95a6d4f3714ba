-- The naive layer for every year, each year with its own limits.
WITH v AS (
  SELECT p.year, s.state || s.county AS fips, s.geo_id,
         round_even(CAST(p.emp AS DOUBLE) / nullif(p.estabs, 0), 0) AS avg_size_estabs
  FROM county_shapes s JOIN {{apply_crosswalk_panel}} p ON p.fips = s.state || s.county
  WHERE s.state NOT IN ('02', '15', '72')
),
l AS (SELECT year, list_sort(list_distinct(quantile_cont(avg_size_estabs, [0.2, 0.4, 0.6, 0.8, 1.0]))) AS lim
      FROM v WHERE avg_size_estabs IS NOT NULL GROUP BY year)
SELECT v.year, v.fips, v.avg_size_estabs,
       CASE WHEN v.avg_size_estabs IS NOT NULL
            THEN CAST(len(list_filter(l.lim, lambda b: b < v.avg_size_estabs)) AS INTEGER) END AS class,
       p.geometry
FROM v LEFT JOIN l ON l.year = v.year JOIN {{project_equal_area}} p ON p.geo_id = v.geo_id
