-- Each naive-layer row with the number of distinct limits strictly below its value.
WITH layer AS (SELECT * FROM {{boundary_value_join}}),
l AS (SELECT list_sort(list_distinct(quantile_cont(avg_size_estabs, [0.2, 0.4, 0.6, 0.8, 1.0]))) AS lim
      FROM layer WHERE avg_size_estabs IS NOT NULL)
SELECT fips, avg_size_estabs,
       CASE WHEN avg_size_estabs IS NOT NULL
            THEN CAST(len(list_filter(lim, lambda b: b < avg_size_estabs)) AS INTEGER) END AS class
FROM layer, l
