-- Codes of 1989 and 1990 labelled by the side(s) they appear on.
WITH f AS (SELECT * FROM {{clean_annual_facts}}),
l AS (SELECT DISTINCT fips FROM f WHERE year = '1989'),
r AS (SELECT DISTINCT fips FROM f WHERE year = '1990')
SELECT coalesce(l.fips, r.fips) AS fips,
       CASE WHEN l.fips IS NOT NULL AND r.fips IS NOT NULL THEN 'both'
            WHEN l.fips IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM l FULL OUTER JOIN r ON l.fips = r.fips
