"""DataFrame-to-DataFrame operators of the crosswalk method."""
