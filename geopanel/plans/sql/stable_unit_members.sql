-- Per stable code: sorted member codes and the years it spans.
SELECT new_fips, list_sort(list_distinct(list(fips))) AS members,
       CAST(count(DISTINCT fips) AS INTEGER) AS member_count,
       min(year) AS first_year, max(year) AS last_year
FROM {{build_unit_crosswalk}} GROUP BY new_fips
