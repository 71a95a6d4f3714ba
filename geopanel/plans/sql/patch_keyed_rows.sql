-- Private county records with delete patches, then recode patches, applied.
WITH scoped AS (SELECT * FROM qcew_annual WHERE own_code = '5' AND agglvl_code = '71'),
deletes AS (SELECT DISTINCT fips, year FROM row_patches WHERE action = 'delete'),
recodes AS (SELECT fips, year, min(new_fips) AS new_fips FROM row_patches
            WHERE action = 'recode' GROUP BY fips, year)
SELECT s.* REPLACE (coalesce(r.new_fips, s.area_fips) AS area_fips)
FROM scoped s
LEFT JOIN recodes r ON r.fips = s.area_fips AND r.year = s.year
WHERE NOT EXISTS (SELECT 1 FROM deletes d WHERE d.fips = s.area_fips AND d.year = s.year)
