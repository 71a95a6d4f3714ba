-- The boundary table itself.
SELECT geo_id, state, county, name, lsad, census_area, geometry FROM county_shapes
