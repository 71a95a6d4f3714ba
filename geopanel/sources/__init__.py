"""Scans and sinks: Parquet inputs, headed CSV, zipped yearly archives, shapefiles."""
