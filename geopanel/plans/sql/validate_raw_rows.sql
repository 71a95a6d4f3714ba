-- Rows breaking each of the three format rules.
WITH c AS (
  SELECT
    NOT coalesce(length(area_fips) = 5 AND (regexp_full_match(area_fips, '[0-9]{5}')
                                            OR area_fips = 'US000'), false) AS bad_code,
    NOT coalesce(regexp_full_match(year, '[0-9]{4}') AND CAST(year AS INTEGER) BETWEEN 1983 AND 2009,
                 false) AS bad_year,
    NOT coalesce(coalesce(regexp_full_match(annual_avg_estabs_count, '[0-9]+(\.[0-9]+)?'), true)
      AND coalesce(regexp_full_match(annual_avg_emplvl, '[0-9]+(\.[0-9]+)?'), true)
      AND coalesce(regexp_full_match(total_annual_wages, '[0-9]+(\.[0-9]+)?'), true)
      AND coalesce(regexp_full_match(taxable_annual_wages, '[0-9]+(\.[0-9]+)?'), true)
      AND coalesce(regexp_full_match(annual_contributions, '[0-9]+(\.[0-9]+)?'), true)
      AND coalesce(regexp_full_match(annual_avg_wkly_wage, '[0-9]+(\.[0-9]+)?'), true)
      AND coalesce(regexp_full_match(avg_annual_pay, '[0-9]+(\.[0-9]+)?'), true), false) AS bad_measure
  FROM qcew_annual
)
SELECT 'code' AS rule, CAST(count(*) FILTER (WHERE bad_code) AS BIGINT) AS failing FROM c
UNION ALL SELECT 'year', CAST(count(*) FILTER (WHERE bad_year) AS BIGINT) FROM c
UNION ALL SELECT 'measure', CAST(count(*) FILTER (WHERE bad_measure) AS BIGINT) FROM c
