-- All-owners county totals, patched and mapped: wages summed, weekly wage weighted by employment.
WITH latest AS (
  SELECT * FROM qcew_annual WHERE own_code = '0' AND agglvl_code = '70'
  QUALIFY row_number() OVER (
    PARTITION BY area_fips, own_code, industry_code, agglvl_code, size_code, year, qtr
    ORDER BY loaded_at DESC) = 1
),
patched AS (
  SELECT coalesce((SELECT min(p.new_fips) FROM row_patches p
                   WHERE p.action = 'recode' AND p.fips = l.area_fips AND p.year = l.year),
                  l.area_fips) AS fips,
         year,
         round_even(CAST(total_annual_wages AS DOUBLE), 0) AS total,
         round_even(CAST(taxable_annual_wages AS DOUBLE), 0) AS taxable,
         CAST(annual_avg_wkly_wage AS DOUBLE) AS wage,
         CAST(annual_avg_emplvl AS DOUBLE) AS weight
  FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM row_patches p
                    WHERE p.action = 'delete' AND p.fips = l.area_fips AND p.year = l.year)
)
SELECT year, new_fips AS fips,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS total_annual_wages,
       CAST(coalesce(sum(taxable), 0) AS BIGINT) AS taxable_annual_wages,
       sum(wage * weight) / nullif(sum(weight) FILTER (wage IS NOT NULL), 0) AS annual_avg_wkly_wage
FROM patched JOIN {{build_unit_crosswalk}} USING (fips, year)
GROUP BY year, new_fips
