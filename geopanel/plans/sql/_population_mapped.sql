-- Distinct population rows of 1983-2009 re-keyed through the crosswalk.
SELECT x.year, x.new_fips AS fips, p.population, p.mean_age
FROM (SELECT DISTINCT * FROM area_population WHERE year BETWEEN 1983 AND 2009) p
JOIN {{build_unit_crosswalk}} x ON x.fips = p.fips AND x.year = lpad(CAST(p.year AS VARCHAR), 4, '0')
