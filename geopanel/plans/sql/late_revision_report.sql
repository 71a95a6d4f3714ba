-- Rows per data year and calendar year of arrival.
SELECT year, CAST(year(loaded_at) AS INTEGER) AS arrival_year, CAST(count(*) AS BIGINT) AS rows
FROM qcew_annual GROUP BY ALL
