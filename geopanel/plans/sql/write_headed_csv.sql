-- The crosswalk read back from its CSV folder.
SELECT * FROM {{build_unit_crosswalk}}
