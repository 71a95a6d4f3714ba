-- Private industry records (levels 74-78), cleaned, mapped and summed.
WITH latest AS (
  SELECT * FROM qcew_annual
  WHERE own_code = '5' AND agglvl_code IN ('74', '75', '76', '77', '78')
    AND NOT (starts_with(area_fips, '02') OR starts_with(area_fips, '15')
             OR starts_with(area_fips, '72') OR starts_with(area_fips, '78'))
    AND NOT (ends_with(area_fips, '996') OR ends_with(area_fips, '997')
             OR ends_with(area_fips, '998') OR ends_with(area_fips, '999'))
  QUALIFY row_number() OVER (
    PARTITION BY area_fips, own_code, industry_code, agglvl_code, size_code, year, qtr
    ORDER BY loaded_at DESC) = 1
),
deletes AS (SELECT DISTINCT fips, year FROM row_patches WHERE action = 'delete'),
recodes AS (SELECT fips, year, min(new_fips) AS new_fips FROM row_patches
            WHERE action = 'recode' GROUP BY fips, year),
rec AS (
  SELECT coalesce(r.new_fips, l.area_fips) AS fips, l.year, l.industry_code, l.disclosure_code,
         CAST(round_even(CAST(l.annual_avg_estabs_count AS DECIMAL(38, 18)), 0) AS BIGINT) AS estabs,
         CAST(round_even(CAST(l.annual_avg_emplvl AS DECIMAL(38, 18)), 0) AS BIGINT) AS emp,
         CAST(round_even(CAST(l.total_annual_wages AS DECIMAL(38, 18)), 0) AS BIGINT) AS tot_wages
  FROM latest l
  LEFT JOIN recodes r ON r.fips = l.area_fips AND r.year = l.year
  WHERE NOT EXISTS (SELECT 1 FROM deletes d WHERE d.fips = l.area_fips AND d.year = l.year)
),
s AS (
  SELECT x.year, x.new_fips AS fips, rec.industry_code,
         CAST(coalesce(sum(estabs), 0) AS BIGINT) AS estabs,
         CAST(coalesce(sum(emp), 0) AS BIGINT) AS emp,
         CAST(coalesce(sum(tot_wages), 0) AS BIGINT) AS tot_wages,
         CAST(count(*) FILTER (WHERE disclosure_code = 'N') AS BIGINT) AS withheld
  FROM rec JOIN {{build_unit_crosswalk}} x ON x.fips = rec.fips AND x.year = rec.year
  GROUP BY x.year, x.new_fips, rec.industry_code
)
SELECT *, round_even(CAST(tot_wages AS DOUBLE) / nullif(emp, 0), 0) AS avg_annual_pay FROM s
