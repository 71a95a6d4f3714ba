-- Per stable unit: panel years, years with mapped facts, and balance.
WITH p AS (SELECT fips, CAST(count(*) AS INTEGER) AS years_present
           FROM {{apply_crosswalk_panel}} GROUP BY fips),
d AS (
  SELECT x.new_fips AS fips, CAST(count(DISTINCT x.year) AS INTEGER) AS years_with_data
  FROM (SELECT DISTINCT fips, year FROM {{clean_annual_facts}}) f
  JOIN {{build_unit_crosswalk}} x ON x.fips = f.fips AND x.year = f.year
  GROUP BY x.new_fips
)
SELECT p.fips, p.years_present, CAST(coalesce(d.years_with_data, 0) AS INTEGER) AS years_with_data,
       coalesce(d.years_with_data, 0) = 27 AS balanced
FROM p LEFT JOIN d ON d.fips = p.fips
