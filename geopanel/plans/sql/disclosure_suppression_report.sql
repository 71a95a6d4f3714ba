-- Latest records and withheld records per year and aggregation level.
WITH latest AS (
  SELECT * FROM qcew_annual
  QUALIFY row_number() OVER (
    PARTITION BY area_fips, own_code, industry_code, agglvl_code, size_code, year, qtr
    ORDER BY loaded_at DESC) = 1
)
SELECT year, agglvl_code, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE disclosure_code = 'N') AS BIGINT) AS withheld,
       count(*) FILTER (WHERE disclosure_code = 'N') / count(*) AS withheld_share
FROM latest GROUP BY year, agglvl_code
