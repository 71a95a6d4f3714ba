-- Every raw row without its arrival time.
SELECT * EXCLUDE (loaded_at) FROM qcew_annual
