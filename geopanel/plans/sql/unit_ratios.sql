-- Average annual pay and average establishment size per panel row.
SELECT year, fips,
       round_even(CAST(tot_wages AS DOUBLE) / nullif(emp, 0), 0) AS avg_annual_pay,
       round_even(CAST(emp AS DOUBLE) / nullif(estabs, 0), 0) AS avg_size_estabs
FROM {{apply_crosswalk_panel}}
