-- Codes with a gap, a change notice, or both.
WITH g AS (SELECT DISTINCT fips FROM {{coverage_gaps}}),
e AS (SELECT * FROM {{change_edges}}),
c AS (SELECT a AS fips FROM e UNION SELECT b FROM e)
SELECT coalesce(g.fips, c.fips) AS fips,
       CASE WHEN g.fips IS NOT NULL AND c.fips IS NOT NULL THEN 'explained gap'
            WHEN g.fips IS NOT NULL THEN 'unexplained gap' ELSE 'change without gap' END AS status
FROM g FULL OUTER JOIN c ON g.fips = c.fips
