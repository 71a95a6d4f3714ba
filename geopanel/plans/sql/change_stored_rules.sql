-- After a change of rules the stored panel is that of the new rules.
SELECT * FROM {{apply_crosswalk_panel}}
