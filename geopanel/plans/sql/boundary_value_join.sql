-- Year-2000 average establishment size on boundaries outside states 02, 15, 72.
SELECT s.state || s.county AS fips, s.name,
       round_even(CAST(p.emp AS DOUBLE) / nullif(p.estabs, 0), 0) AS avg_size_estabs,
       s.geometry
FROM county_shapes s
JOIN {{apply_crosswalk_panel}} p ON p.fips = s.state || s.county AND p.year = '2000'
WHERE s.state NOT IN ('02', '15', '72')
