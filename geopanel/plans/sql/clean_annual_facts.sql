-- Latest version of each private county record, exclusions, then patches.
WITH latest AS (
  SELECT *
  FROM qcew_annual
  WHERE own_code = '5' AND agglvl_code = '71'
    AND NOT (starts_with(area_fips, '02') OR starts_with(area_fips, '15')
             OR starts_with(area_fips, '72') OR starts_with(area_fips, '78'))
    AND NOT (ends_with(area_fips, '996') OR ends_with(area_fips, '997')
             OR ends_with(area_fips, '998') OR ends_with(area_fips, '999'))
  QUALIFY row_number() OVER (
    PARTITION BY area_fips, own_code, industry_code, agglvl_code, size_code, year, qtr
    ORDER BY loaded_at DESC) = 1
),
deletes AS (SELECT DISTINCT fips, year FROM row_patches WHERE action = 'delete'),
recodes AS (
  SELECT fips, year, min(new_fips) AS new_fips
  FROM row_patches WHERE action = 'recode' GROUP BY fips, year
)
SELECT coalesce(r.new_fips, l.area_fips) AS fips,
       l.year,
       l.annual_avg_estabs_count AS estabs,
       l.annual_avg_emplvl AS emp,
       l.total_annual_wages AS tot_wages,
       l.annual_avg_wkly_wage AS avg_wkly_wage,
       l.avg_annual_pay AS avg_ann_pay,
       substr(l.area_fips, 1, 2) AS state,
       substr(l.area_fips, length(l.area_fips) - 2, 3) AS county
FROM latest l
LEFT JOIN recodes r ON r.fips = l.area_fips AND r.year = l.year
WHERE NOT EXISTS (SELECT 1 FROM deletes d WHERE d.fips = l.area_fips AND d.year = l.year)
