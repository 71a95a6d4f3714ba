-- For every period, codes reachable from each other through the events dated in it.
WITH RECURSIVE links AS (
  SELECT f.y::INT AS first_year, l.y::INT AS last_year, from_fips AS u, to_fips AS v
  FROM {{dated_change_events}} e, range(1983, 2010) f(y), range(1983, 2010) l(y)
  WHERE f.y < l.y AND year(date) BETWEEN f.y AND l.y
),
ways AS (SELECT * FROM links UNION SELECT first_year, last_year, v, u FROM links),
reach(first_year, last_year, u, v) AS (
  SELECT * FROM ways
  UNION
  SELECT r.first_year, r.last_year, r.u, b.v
  FROM reach r JOIN ways b ON b.u = r.v AND b.first_year = r.first_year AND b.last_year = r.last_year
),
known AS (SELECT DISTINCT state || county AS fips FROM county_shapes)
SELECT first_year, last_year, u AS fips, coalesce(min(known.fips), min(v)) AS new_fips
FROM reach LEFT JOIN known ON known.fips = v GROUP BY ALL
