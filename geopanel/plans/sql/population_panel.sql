-- Population total, weighted mean age and mapped rows per (year, stable code).
SELECT year, fips, CAST(coalesce(sum(population), 0) AS BIGINT) AS population,
       sum(mean_age * population) FILTER (WHERE mean_age IS NOT NULL AND population IS NOT NULL)
         / nullif(sum(population) FILTER (WHERE mean_age IS NOT NULL AND population IS NOT NULL), 0)
         AS mean_age,
       CAST(count(*) AS BIGINT) AS rows
FROM {{_population_mapped}} GROUP BY year, fips
