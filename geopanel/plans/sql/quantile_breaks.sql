-- Distinct five-class quantile limits of the naive layer's values.
WITH v AS (SELECT avg_size_estabs AS v FROM {{boundary_value_join}} WHERE avg_size_estabs IS NOT NULL),
l AS (SELECT list_sort(list_distinct(quantile_cont(v, [0.2, 0.4, 0.6, 0.8, 1.0]))) AS lim,
             min(v) AS low FROM v),
e AS (SELECT low, lim, unnest(range(len(lim))) AS i FROM l)
SELECT CAST(i AS INTEGER) AS class,
       CASE WHEN i = 0 THEN low ELSE lim[i] END AS lower, lim[i + 1] AS upper
FROM e
