-- Pairs of shapes sharing a segment in either direction, by brute-force self join.
WITH rings AS (
  SELECT geo_id, unnest(geometry) AS ring FROM county_shapes WHERE geometry IS NOT NULL
),
seg AS (
  SELECT geo_id, unnest(list_transform(range(1, len(ring)), lambda i: [ring[i], ring[i + 1]])) AS s
  FROM rings
),
keyed AS (
  SELECT DISTINCT geo_id,
         CASE WHEN (s[1].x, s[1].y) <= (s[2].x, s[2].y) THEN s[1] ELSE s[2] END AS lo,
         CASE WHEN (s[1].x, s[1].y) <= (s[2].x, s[2].y) THEN s[2] ELSE s[1] END AS hi
  FROM seg
)
SELECT DISTINCT a.geo_id AS a, b.geo_id AS b
FROM keyed a JOIN keyed b ON a.lo = b.lo AND a.hi = b.hi AND a.geo_id < b.geo_id
