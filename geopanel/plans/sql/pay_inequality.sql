-- The smallest pay at which the running share of jobs reaches each level.
WITH rows AS (
  SELECT year, industry_code, emp, tot_wages / emp::DOUBLE AS pay FROM {{industry_detail_panel}} WHERE emp > 0
),
groups AS (
  SELECT * FROM rows UNION ALL
  SELECT year, NULL, emp, pay FROM rows WHERE length(industry_code) = 2
),
running AS (
  SELECT *, sum(emp) OVER (PARTITION BY year, industry_code ORDER BY pay) AS upto,
         sum(emp) OVER (PARTITION BY year, industry_code) AS total
  FROM groups
)
SELECT year, industry_code, max(total)::BIGINT AS jobs,
       min(pay) FILTER (upto * 100 >= total * 10) AS p10, min(pay) FILTER (upto * 100 >= total * 50) AS p50,
       min(pay) FILTER (upto * 100 >= total * 90) AS p90,
       min(pay) FILTER (upto * 100 >= total * 90) / nullif(min(pay) FILTER (upto * 100 >= total * 10), 0) AS gap
FROM running GROUP BY ALL
