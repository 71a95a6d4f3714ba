-- Every vertex projected with the ellipsoidal oblique formulas (Snyder 1987, ch. 24).
WITH k AS ({{_laea_constants}}),
pts AS (
  SELECT s.geo_id, s.geometry, k.*
  FROM county_shapes s, k
)
SELECT geo_id,
  list_transform(geometry, lambda ring: list_transform(ring, lambda p: {
    'x': rq * sqrt(2 / (1 + sb1 * sin(asin((1 - e2) * (sin(radians(p.y)) / (1 - e2 * sin(radians(p.y)) ^ 2)
            - 1 / (2 * e) * ln((1 - e * sin(radians(p.y))) / (1 + e * sin(radians(p.y))))) / qp))
          + cb1 * cos(asin((1 - e2) * (sin(radians(p.y)) / (1 - e2 * sin(radians(p.y)) ^ 2)
            - 1 / (2 * e) * ln((1 - e * sin(radians(p.y))) / (1 + e * sin(radians(p.y))))) / qp))
            * cos(radians(p.x) - radians(-95.0))))
         * d * cos(asin((1 - e2) * (sin(radians(p.y)) / (1 - e2 * sin(radians(p.y)) ^ 2)
            - 1 / (2 * e) * ln((1 - e * sin(radians(p.y))) / (1 + e * sin(radians(p.y))))) / qp))
         * sin(radians(p.x) - radians(-95.0)),
    'y': rq * sqrt(2 / (1 + sb1 * sin(asin((1 - e2) * (sin(radians(p.y)) / (1 - e2 * sin(radians(p.y)) ^ 2)
            - 1 / (2 * e) * ln((1 - e * sin(radians(p.y))) / (1 + e * sin(radians(p.y))))) / qp))
          + cb1 * cos(asin((1 - e2) * (sin(radians(p.y)) / (1 - e2 * sin(radians(p.y)) ^ 2)
            - 1 / (2 * e) * ln((1 - e * sin(radians(p.y))) / (1 + e * sin(radians(p.y))))) / qp))
            * cos(radians(p.x) - radians(-95.0))))
         / d * (cb1 * sin(asin((1 - e2) * (sin(radians(p.y)) / (1 - e2 * sin(radians(p.y)) ^ 2)
            - 1 / (2 * e) * ln((1 - e * sin(radians(p.y))) / (1 + e * sin(radians(p.y))))) / qp))
           - sb1 * cos(asin((1 - e2) * (sin(radians(p.y)) / (1 - e2 * sin(radians(p.y)) ^ 2)
            - 1 / (2 * e) * ln((1 - e * sin(radians(p.y))) / (1 + e * sin(radians(p.y))))) / qp))
             * cos(radians(p.x) - radians(-95.0)))
  })) AS geometry
FROM pts
