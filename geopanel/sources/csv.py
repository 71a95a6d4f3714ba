"""Headed CSV: every column read as text, written with a header row.

Reading never infers types, so unit codes keep their leading zeros and
measures keep their delivered text (``123.0`` stays ``123.0``).  A null token
(``NA`` by default) and an empty field read as null; quotes around nothing are
the empty text.  Spaces, doubled quotes and line breaks inside quotes stay as
they are, in both directions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel.session import output_path


# Standard quoting: a quote inside a quoted field is doubled, spaces belong to the field.
_QUOTING = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}
# Stands for null where no token does; it cannot occur in a text file.
_NO_TOKEN = "\x00"


def text_schema(columns: Iterable[str]) -> T.StructType:
    """An all-text schema with the given column names, in order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_headed_csv(spark: SparkSession, paths: str | list[str],
                    columns: Iterable[str] | None = None,
                    null_token: str | None = "NA", line_breaks: bool = True) -> DataFrame:
    """Reads headed CSV files with every column as text.

    A file whose quoted fields can hold line breaks is read by one task.  Turn
    ``line_breaks`` off for large files without them, so that Spark splits them.

    With ``columns`` given, each file's header is checked against them and a
    file whose header differs fails the read (a plain multi-file scan would
    bind columns by position and mix them silently).  Without ``columns`` the
    names come from the header.
    """
    reader = spark.read.options(**_QUOTING, inferSchema=False, mode="FAILFAST",
                                multiLine=line_breaks,
                                nullValue=_NO_TOKEN if null_token is None else null_token)
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", False)
    return reader.csv(paths)


def write_headed_csv(df: DataFrame, path: str, null_token: str | None = None) -> None:
    """Writes ``df`` as a headed CSV folder, replacing what the folder held."""
    w = df.write.mode("overwrite").options(**_QUOTING)
    if null_token is not None:
        w = w.option("nullValue", null_token)
    w.csv(path)


def whole_number_text(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keys first, then every other column as a whole number in plain digits.

    Doubles are rounded half to even; nulls stay null and are written as
    empty fields.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]

    def digits(name: str):
        dtype = dict(df.dtypes)[name]
        c = F.col(name)
        if dtype in ("double", "float") or dtype.startswith("decimal"):
            c = F.bround(c, 0)
        return c.cast("long").cast("string").alias(name)

    return df.select(*[F.col(k).cast("string") for k in keys], *[digits(c) for c in rest])


def export_panel_csv(panel: DataFrame, spark: SparkSession, name: str = "panel_csv",
                     keys: Iterable[str] = ("year", "fips")) -> DataFrame:
    """Writes the panel as headed CSV under the session's outputs and reads it back as text.

    Rows are written in ascending key order across the files: ``orderBy``
    range-partitions them, so no task sorts the whole panel.
    """
    keys = list(keys)
    path = output_path(spark, name)
    text = whole_number_text(panel, keys)
    write_headed_csv(text.orderBy(*keys), path)
    return read_headed_csv(spark, path, text.columns, null_token=None)
