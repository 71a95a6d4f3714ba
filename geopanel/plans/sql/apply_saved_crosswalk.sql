-- The panel with average establishment size.
SELECT *, round_even(CAST(emp AS DOUBLE) / nullif(estabs, 0), 0) AS avg_size_estabs
FROM {{apply_crosswalk_panel}}
