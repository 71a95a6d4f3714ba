-- Yearly wage totals of the clean facts and of the panel.
WITH f AS (
  SELECT year, CAST(sum(CAST(round_even(CAST(tot_wages AS DECIMAL(38, 18)), 0) AS BIGINT)) AS BIGINT) AS facts_wages
  FROM {{clean_annual_facts}} GROUP BY year
),
p AS (SELECT year, CAST(sum(tot_wages) AS BIGINT) AS panel_wages FROM {{apply_crosswalk_panel}} GROUP BY year)
SELECT f.year, f.facts_wages, p.panel_wages,
       coalesce(f.facts_wages = p.panel_wages, f.facts_wages IS NULL AND p.panel_wages IS NULL) AS equal
FROM f LEFT JOIN p ON p.year = f.year
