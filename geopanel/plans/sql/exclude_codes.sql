-- Raw records outside excluded states and pseudo units.
SELECT * FROM qcew_annual
WHERE NOT coalesce(starts_with(area_fips, '02') OR starts_with(area_fips, '15')
                   OR starts_with(area_fips, '72') OR starts_with(area_fips, '78')
                   OR ends_with(area_fips, '996') OR ends_with(area_fips, '997')
                   OR ends_with(area_fips, '998') OR ends_with(area_fips, '999'), false)
