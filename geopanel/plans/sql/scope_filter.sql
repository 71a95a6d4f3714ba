-- Raw records of private ownership at county level.
SELECT * FROM qcew_annual WHERE own_code = '5' AND agglvl_code = '71'
