-- Population-weighted mean age per (year, stable code).
SELECT year, fips,
       sum(mean_age * population) FILTER (WHERE mean_age IS NOT NULL AND population IS NOT NULL)
         / nullif(sum(population) FILTER (WHERE mean_age IS NOT NULL AND population IS NOT NULL), 0)
         AS mean_age
FROM {{_population_mapped}} GROUP BY year, fips
