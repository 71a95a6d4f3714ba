-- Year-2000 jobs per km2 over the boundaries of each stable unit's members.
WITH a AS (
  SELECT s.state || s.county AS fips, pa.area_km2
  FROM {{projected_unit_area}} pa JOIN county_shapes s ON s.geo_id = pa.geo_id
),
m AS (SELECT DISTINCT fips, new_fips FROM {{build_unit_crosswalk}} WHERE year = '2000'),
u AS (SELECT m.new_fips, sum(a.area_km2) AS area_km2 FROM m JOIN a ON a.fips = m.fips GROUP BY m.new_fips)
SELECT p.fips, p.emp, u.area_km2, CASE WHEN u.area_km2 <> 0 THEN p.emp / u.area_km2 END AS density
FROM {{apply_crosswalk_panel}} p JOIN u ON u.new_fips = p.fips
WHERE p.year = '2000'
