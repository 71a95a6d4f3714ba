"""Reading the input tables of a run from one folder of Parquet files.

Each table is read lazily; Spark prunes columns and pushes filters into the
Parquet scan, so naming a table here costs nothing until a job uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("qcew_annual", "unit_rules", "backfill_ranges", "row_patches",
          "change_notices", "county_shapes", "county_shape_versions", "area_population")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """The input tables of one run, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
