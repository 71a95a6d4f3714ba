-- One row per code with a 0/1 flag per year and the number of years observed.
WITH g AS (
  SELECT fips,
  CAST(max(CASE WHEN year = '1983' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1983,
  CAST(max(CASE WHEN year = '1984' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1984,
  CAST(max(CASE WHEN year = '1985' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1985,
  CAST(max(CASE WHEN year = '1986' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1986,
  CAST(max(CASE WHEN year = '1987' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1987,
  CAST(max(CASE WHEN year = '1988' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1988,
  CAST(max(CASE WHEN year = '1989' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1989,
  CAST(max(CASE WHEN year = '1990' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1990,
  CAST(max(CASE WHEN year = '1991' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1991,
  CAST(max(CASE WHEN year = '1992' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1992,
  CAST(max(CASE WHEN year = '1993' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1993,
  CAST(max(CASE WHEN year = '1994' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1994,
  CAST(max(CASE WHEN year = '1995' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1995,
  CAST(max(CASE WHEN year = '1996' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1996,
  CAST(max(CASE WHEN year = '1997' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1997,
  CAST(max(CASE WHEN year = '1998' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1998,
  CAST(max(CASE WHEN year = '1999' THEN 1 ELSE 0 END) AS INTEGER) AS fips_1999,
  CAST(max(CASE WHEN year = '2000' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2000,
  CAST(max(CASE WHEN year = '2001' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2001,
  CAST(max(CASE WHEN year = '2002' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2002,
  CAST(max(CASE WHEN year = '2003' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2003,
  CAST(max(CASE WHEN year = '2004' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2004,
  CAST(max(CASE WHEN year = '2005' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2005,
  CAST(max(CASE WHEN year = '2006' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2006,
  CAST(max(CASE WHEN year = '2007' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2007,
  CAST(max(CASE WHEN year = '2008' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2008,
  CAST(max(CASE WHEN year = '2009' THEN 1 ELSE 0 END) AS INTEGER) AS fips_2009
  FROM {{clean_annual_facts}} GROUP BY fips
)
SELECT *, CAST(fips_1983 + fips_1984 + fips_1985 + fips_1986 + fips_1987 + fips_1988 + fips_1989 + fips_1990 + fips_1991 + fips_1992 + fips_1993 + fips_1994 + fips_1995 + fips_1996 + fips_1997 + fips_1998 + fips_1999 + fips_2000 + fips_2001 + fips_2002 + fips_2003 + fips_2004 + fips_2005 + fips_2006 + fips_2007 + fips_2008 + fips_2009 AS INTEGER) AS num_years_observed
FROM g
