-- Constants of the Lambert azimuthal equal-area map centred at 30N, 95W on GRS80.
SELECT * FROM (
  SELECT *, a * sqrt(qp / 2) AS rq,
         a * (cos(radians(30.0)) / sqrt(1 - e2 * sin(radians(30.0)) ^ 2))
           / (a * sqrt(qp / 2) * cos(asin(q1 / qp))) AS d,
         sin(asin(q1 / qp)) AS sb1, cos(asin(q1 / qp)) AS cb1
  FROM (
    SELECT *, (1 - e2) * (1 / (1 - e2) - 1 / (2 * e) * ln((1 - e) / (1 + e))) AS qp,
           (1 - e2) * (sin(radians(30.0)) / (1 - e2 * sin(radians(30.0)) ^ 2)
                       - 1 / (2 * e) * ln((1 - e * sin(radians(30.0))) / (1 + e * sin(radians(30.0))))) AS q1
    FROM (SELECT 6378137.0 AS a, e2, sqrt(e2) AS e
          FROM (SELECT 2 * (1 / 298.257222101) - (1 / 298.257222101) ^ 2 AS e2))
  )
)
