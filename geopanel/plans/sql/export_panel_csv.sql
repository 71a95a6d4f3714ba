-- The panel with every number as whole-number text.
SELECT year, fips, CAST(estabs AS VARCHAR) AS estabs, CAST(emp AS VARCHAR) AS emp,
       CAST(tot_wages AS VARCHAR) AS tot_wages,
       CAST(CAST(avg_annual_pay AS BIGINT) AS VARCHAR) AS avg_annual_pay
FROM {{apply_crosswalk_panel}}
