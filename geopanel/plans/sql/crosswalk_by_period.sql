-- The crosswalk of 1990-2009 with the rules of groups that changed in those years,
-- and of independent cities.
WITH member AS (
  SELECT new_fips AS target, fips FROM unit_rules UNION SELECT new_fips, new_fips FROM unit_rules
),
seen AS (
  SELECT fips, count(DISTINCT year) AS n FROM {{clean_annual_facts}}
  WHERE year BETWEEN '1990' AND '2009' GROUP BY fips
),
named AS (
  SELECT notice_id, unnest(list_distinct(regexp_extract_all(text, '\((\d{2}-\d{3})\)', 1))) AS code
  FROM change_notices WHERE decade IN ('1990s', '2000s')
),
changed AS (
  SELECT target FROM member JOIN seen USING (fips) WHERE n < 20
  UNION
  SELECT target FROM named JOIN member ON replace(code, '-', '') = fips
  GROUP BY notice_id, target HAVING count(DISTINCT fips) >= 2
),
applied AS (
  SELECT DISTINCT fips, new_fips FROM unit_rules
  WHERE new_fips IN (FROM changed)
     OR reason = 'independent city combined with surrounding county'
)
SELECT DISTINCT fips, year, coalesce(a.new_fips, f.fips) AS new_fips
FROM {{clean_annual_facts}} f LEFT JOIN applied a USING (fips)
WHERE year BETWEEN '1990' AND '2009'
UNION
SELECT b.* FROM {{backfill_keys}} b WHERE fips IN (SELECT fips FROM applied)
  AND year BETWEEN '1990' AND '2009'
