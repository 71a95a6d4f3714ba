-- The naive layer: values, classes and projected geometry of year-2000 boundaries.
WITH c AS (SELECT * FROM {{quantile_classify}}),
b AS (SELECT * FROM {{boundary_value_join}}),
p AS (SELECT s.state || s.county AS fips, pe.geometry FROM {{project_equal_area}} pe
      JOIN county_shapes s ON s.geo_id = pe.geo_id)
SELECT b.fips, b.name, b.avg_size_estabs, c.class, p.geometry
FROM b JOIN c ON c.fips = b.fips JOIN p ON p.fips = b.fips
