-- Each distinct rule with the latest titles of both codes and its reason.
WITH names AS (
  SELECT area_fips AS fips, area_title AS name FROM qcew_annual
  QUALIFY row_number() OVER (PARTITION BY area_fips
                             ORDER BY CAST(year AS INTEGER) DESC, loaded_at DESC, area_title) = 1
),
r AS (SELECT fips, new_fips, min(reason) AS reason FROM unit_rules GROUP BY fips, new_fips)
SELECT r.fips, a.name AS fips_name, r.new_fips, b.name AS new_name, r.reason
FROM r LEFT JOIN names a ON a.fips = r.fips LEFT JOIN names b ON b.fips = r.new_fips
