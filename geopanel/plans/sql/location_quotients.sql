-- Sector location quotients from the two-digit rows of the industry panel.
WITH r AS (SELECT year, fips, industry_code, emp FROM {{industry_detail_panel}}
           WHERE length(industry_code) = 2),
u AS (SELECT year, fips, sum(emp) AS unit_total FROM r GROUP BY ALL),
s AS (SELECT year, industry_code, sum(emp) AS sector_total FROM r GROUP BY ALL),
t AS (SELECT year, sum(emp) AS all_total FROM r GROUP BY ALL)
SELECT r.year, r.fips, r.industry_code, r.emp,
       (r.emp / nullif(u.unit_total, 0)) / nullif(s.sector_total / nullif(t.all_total, 0), 0) AS lq
FROM r JOIN u USING (year, fips) JOIN s USING (year, industry_code) JOIN t USING (year)
