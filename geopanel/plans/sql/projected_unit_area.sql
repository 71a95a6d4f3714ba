-- Clockwise-positive shoelace area of the projected rings, in km2.
WITH p AS (SELECT * FROM {{project_equal_area}}),
rings AS (
  SELECT p.geo_id, unnest(p.geometry) AS ring FROM p WHERE p.geometry IS NOT NULL
),
ring_area AS (
  SELECT geo_id,
         coalesce(list_sum(list_transform(range(1, len(ring)),
                  lambda i: ring[i + 1].x * ring[i].y - ring[i].x * ring[i + 1].y)), 0) / 2 AS area
  FROM rings
)
SELECT s.geo_id, coalesce(sum(r.area), 0) / 1e6 AS area_km2, s.census_area * 2.589988110336 AS census_km2
FROM county_shapes s LEFT JOIN ring_area r ON r.geo_id = s.geo_id
WHERE s.geometry IS NOT NULL
GROUP BY s.geo_id, s.census_area
