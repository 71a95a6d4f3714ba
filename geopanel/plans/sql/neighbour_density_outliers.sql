-- Jobs per km2 of each code and of its neighbours, over the boundaries of each year.
WITH c AS (SELECT * FROM {{_laea_constants}}),
version AS (
  SELECT version_id, state || county AS fips, unnest(range(first_year, last_year + 1)) AS y, first_year, geometry
  FROM county_shape_versions WHERE first_year <= last_year
),
chosen AS (
  SELECT * FROM version
  QUALIFY row_number() OVER (PARTITION BY fips, y ORDER BY first_year DESC, version_id) = 1
),
points AS (
  SELECT version_id, r, i, radians(ring[i].x + 95) AS dl, sin(radians(ring[i].y)) AS sp, ring[i] AS p
  FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i
        FROM (SELECT version_id, unnest(range(1, len(geometry) + 1)) AS r, unnest(geometry) AS ring
              FROM county_shape_versions))
),
authalic AS (
  SELECT p.*, c.*, (1 - e2) * (sp / (1 - e2 * sp ^ 2) - 1 / (2 * e) * ln((1 - e * sp) / (1 + e * sp))) / qp AS sb
  FROM points p, c
),
plane AS (
  SELECT *, rq * sqrt(2 / (1 + sb1 * sb + cb1 * sqrt(1 - sb * sb) * cos(dl))) AS b, sqrt(1 - sb * sb) AS cb
  FROM authalic
),
edge AS (
  SELECT version_id, p, lead(p) OVER w AS q, b * d * cb * sin(dl) AS x,
         b / d * (cb1 * sb - sb1 * cb * cos(dl)) AS y, lead(b * d * cb * sin(dl)) OVER w AS x2,
         lead(b / d * (cb1 * sb - sb1 * cb * cos(dl))) OVER w AS y2
  FROM plane WINDOW w AS (PARTITION BY version_id, r ORDER BY i)
),
area AS (SELECT version_id, sum(x2 * y - x * y2) / 2e6 AS km2 FROM edge WHERE x2 IS NOT NULL GROUP BY ALL),
fact AS (
  SELECT f.year, fips, version_id, round_even(f.emp::DOUBLE, 0) AS emp, km2
  FROM {{clean_annual_facts}} f JOIN chosen USING (fips) JOIN area USING (version_id)
  WHERE f.year = y::VARCHAR AND f.emp IS NOT NULL AND km2 > 0
),
side AS (
  SELECT DISTINCT version_id, least((p.x, p.y), (q.x, q.y)) AS lo, greatest((p.x, p.y), (q.x, q.y)) AS hi
  FROM edge WHERE q IS NOT NULL
),
-- A boundary lies within another of few rings when all its corners do.
corner AS (SELECT DISTINCT version_id, p.x AS x, p.y AS y FROM edge),
crossing AS (
  SELECT c.version_id AS a, e.version_id AS b, c.x, c.y, count(*) AS n
  FROM corner c JOIN edge e ON e.q IS NOT NULL AND c.version_id <> e.version_id
    AND (e.p.y > c.y) <> (e.q.y > c.y) AND e.p.x + (c.y - e.p.y) * (e.q.x - e.p.x) / (e.q.y - e.p.y) > c.x
  GROUP BY ALL
),
inside AS (
  SELECT a, b FROM crossing WHERE n % 2 = 1 GROUP BY a, b
  HAVING count(*) = (SELECT count(*) FROM corner k WHERE k.version_id = a)
),
pair AS (
  SELECT s.version_id AS a, t.version_id AS b FROM side s JOIN side t USING (lo, hi) WHERE s.version_id <> t.version_id
  UNION SELECT a, b FROM inside UNION SELECT b, a FROM inside
),
around AS (
  SELECT f.year, f.fips, sum(g.emp) / sum(g.km2) AS density
  FROM fact f JOIN pair ON a = f.version_id JOIN fact g ON g.version_id = b AND g.year = f.year AND g.fips <> f.fips
  GROUP BY ALL
)
SELECT f.year, f.fips, f.emp / f.km2 AS density, a.density AS neighbour_density,
       f.emp / f.km2 / nullif(a.density, 0) AS ratio
FROM fact f LEFT JOIN around a USING (year, fips)
