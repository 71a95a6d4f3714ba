-- Archives with the latest version of each record give the panel of the whole extract.
SELECT * FROM {{apply_crosswalk_panel}}
