-- Stable units of which the population series has both mapped and unmapped codes in a year.
WITH r AS (SELECT fips, min(new_fips) AS target FROM unit_rules GROUP BY fips),
placed AS (
  SELECT p.year::VARCHAR AS year, p.fips AS code, p.population, c.new_fips IS NOT NULL AS mapped,
         coalesce(c.new_fips, r.target, p.fips) AS fips
  FROM (SELECT DISTINCT * FROM area_population WHERE year BETWEEN 1983 AND 2009) p
  LEFT JOIN {{build_unit_crosswalk}} c ON c.fips = p.fips AND c.year = p.year::VARCHAR
  LEFT JOIN r ON r.fips = p.fips
)
SELECT year, fips, list_sort(list(DISTINCT code) FILTER (mapped)) AS mapped_codes,
       list_sort(list(DISTINCT code) FILTER (NOT mapped)) AS missing_codes,
       coalesce(sum(population) FILTER (mapped), 0)::BIGINT AS mapped_value,
       coalesce(sum(population) FILTER (NOT mapped), 0)::BIGINT AS missing_value
FROM placed GROUP BY ALL HAVING bool_or(mapped) AND bool_or(NOT mapped)
