-- Codes, codes observed in all 27 years, and the rest.
WITH c AS (SELECT fips, count(DISTINCT year) AS n FROM {{clean_annual_facts}} GROUP BY fips)
SELECT CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE n = 27) AS BIGINT) AS balanced,
       CAST(count(*) FILTER (WHERE n <> 27) AS BIGINT) AS unbalanced
FROM c
