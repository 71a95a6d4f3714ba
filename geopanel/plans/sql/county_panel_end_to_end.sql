-- The stored pipeline returns the panel of the whole extract.
SELECT * FROM {{apply_crosswalk_panel}}
