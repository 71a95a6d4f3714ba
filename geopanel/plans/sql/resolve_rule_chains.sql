-- Rules followed from each source until a code that is no source.
WITH RECURSIVE r AS (SELECT DISTINCT fips, new_fips FROM unit_rules),
walk(fips, final_fips, hops) AS (
  SELECT fips, new_fips, 1 FROM r
  UNION ALL
  SELECT w.fips, r.new_fips, w.hops + 1 FROM walk w JOIN r ON r.fips = w.final_fips
  WHERE w.hops < 64
)
SELECT fips, final_fips, CAST(hops AS INTEGER) AS hops FROM walk
QUALIFY hops = max(hops) OVER (PARTITION BY fips)
