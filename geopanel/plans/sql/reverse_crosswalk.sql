-- Year-2000 panel values copied to every member code of each stable unit.
SELECT p.year, p.fips AS new_fips, x.fips, p.estabs, p.emp, p.tot_wages, p.avg_annual_pay
FROM {{apply_crosswalk_panel}} p
JOIN {{build_unit_crosswalk}} x ON x.year = p.year AND x.new_fips = p.fips
WHERE p.year = '2000'
