-- Boundaries in the filled layer but not in the naive one.
SELECT f.fips, f.new_fips FROM {{filled_map_layer}} f
WHERE f.fips NOT IN (SELECT fips FROM {{naive_map_layer}})
