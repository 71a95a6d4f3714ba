-- Panel rows of the year 2000.
SELECT * FROM {{apply_crosswalk_panel}} WHERE year = '2000'
