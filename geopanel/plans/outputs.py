"""Writing job outputs so that a stopped run never leaves a half table in use.

Spark's file committer publishes a table's files only when the write job
succeeds, and marks it with ``_SUCCESS``; a rerun with ``overwrite`` replaces
a table left incomplete by a stop.  Reading a written table back also cuts
the lineage, so later stages start from stored data, not from the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.session import output_path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to ``path`` as Parquet, replacing it, and reads it back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_output(spark: SparkSession, df: DataFrame, name: str,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Writes a named output table of the session and reads it back."""
    return write_parquet(df, output_path(spark, name), partition_by)


def write_sorted_output(spark: SparkSession, df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Writes a named output ordered by ``keys`` across its files.

    ``orderBy`` range-partitions the rows, so each file holds one key range and
    the files in name order hold the rows in key order; no task sorts all rows.
    """
    path = output_path(spark, name)
    df.orderBy(*keys).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
