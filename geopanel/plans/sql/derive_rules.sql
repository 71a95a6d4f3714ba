-- Codes linked by notices or rules, each labelled by its group's preferred code.
WITH RECURSIVE e AS (
  SELECT a, b FROM {{change_edges}}
  UNION SELECT fips, new_fips FROM unit_rules
),
links AS (
  SELECT a AS u, b AS v FROM e WHERE a <> b UNION SELECT b, a FROM e WHERE a <> b
),
reach(u, v) AS (
  SELECT u, v FROM links
  UNION
  SELECT r.u, l.v FROM reach r JOIN links l ON l.u = r.v
),
grp AS (SELECT u AS fips, least(u, min(v)) AS component FROM reach GROUP BY u),
pref AS (SELECT DISTINCT state || county AS fips FROM county_shapes),
label AS (
  SELECT g.component, min(p.fips) AS best
  FROM grp g LEFT JOIN pref p ON p.fips = g.fips GROUP BY g.component
)
SELECT g.fips, coalesce(l.best, g.component) AS new_fips
FROM grp g JOIN label l ON l.component = g.component
