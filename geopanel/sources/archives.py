"""Yearly zipped CSV archives, in two layouts, read as one all-text table.

A year manifest names, for every year, the archive to read and the CSV
member inside it; the layout changes at a cutover year.  Only the archives
the manifest names are read, one Spark task per archive (a ZIP member cannot
be split), through a Python data source whose partitions are the manifest's
entries.  The task opens the archive where it runs (any filesystem pyarrow
reaches), seeks to the wanted member and decompresses it as a stream parsed
in Arrow batches, so a task holds neither the archive nor the uncompressed
file, and other members are never opened.

Columns are matched by header name, so a year whose columns come in
another order lands in the same columns; every value stays text, an empty
field is null and a quoted empty field is the empty string.
"""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from geopanel import preset
from geopanel.session import ship_package
from geopanel.sources.csv import text_schema

# Archive and member names of the two layouts; {y} is the four-digit year.
OLD_LAYOUT = ("annual_{y}_v1_totals.zip", "{y}.csv")
NEW_LAYOUT = ("annual_{y}_v2_by_industry.zip", "by_industry/{y}.csv")

RAW_TEXT_COLUMNS = tuple(c for c in preset.RAW_COLUMNS if c != "loaded_at")


def manifest_rows(first: int = preset.FIRST_YEAR, last: int = preset.LAST_YEAR,
                  cutover: int = preset.LAYOUT_CUTOVER_YEAR,
                  old: tuple[str, str] = OLD_LAYOUT,
                  new: tuple[str, str] = NEW_LAYOUT) -> list[tuple[int, str, str]]:
    """(year, archive, member) for every year; the new layout from ``cutover`` on."""
    rows = []
    for y in range(first, last + 1):
        archive, member = old if y < cutover else new
        rows.append((y, archive.format(y=f"{y:04d}"), member.format(y=f"{y:04d}")))
    return rows


def period_manifest(spark: SparkSession, first: int = preset.FIRST_YEAR,
                    last: int = preset.LAST_YEAR, cutover: int = preset.LAYOUT_CUTOVER_YEAR,
                    old: tuple[str, str] = OLD_LAYOUT,
                    new: tuple[str, str] = NEW_LAYOUT) -> DataFrame:
    """The manifest as a table: ``year int, archive string, member string``."""
    return spark.createDataFrame(manifest_rows(first, last, cutover, old, new),
                                 "year int, archive string, member string")


def _check_header(stream, columns: list[str], optional: list[str], where: str) -> None:
    """Fails when the member lacks a column that must be there."""
    header = next(csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")), [])
    missing = [c for c in columns if c not in header and c not in optional]
    if missing:
        raise ValueError(f"{where} has no column {', '.join(missing)}")


def _member_batches(stream, columns: list[str], block_size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of one CSV member, columns matched by header name."""
    reader = pacsv.open_csv(
        stream,
        read_options=pacsv.ReadOptions(block_size=block_size),
        convert_options=pacsv.ConvertOptions(
            column_types={c: pa.string() for c in columns},
            include_columns=columns, include_missing_columns=True,
            strings_can_be_null=True, quoted_strings_can_be_null=False,
            null_values=[""]))
    for batch in reader:
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).cast(pa.string()) for c in columns], names=columns)


def _open_archive(path: str):
    """A seekable file for ``path`` on any filesystem pyarrow knows (local, HDFS, S3, ...)."""
    if "://" in path:
        fs, inner = pafs.FileSystem.from_uri(path)
    else:
        fs, inner = pafs.LocalFileSystem(), path
    return fs.open_input_file(inner)


class _ArchivePartition(InputPartition):
    """One archive and the member to read from it."""

    def __init__(self, path: str, member: str):
        super().__init__((path, member))
        self.path = path
        self.member = member


class _ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.entries = json.loads(options["entries"])
        self.columns = json.loads(options["columns"])
        self.optional = json.loads(options.get("optional", "[]"))
        self.block_size = int(options.get("block_size", 8 << 20))

    def partitions(self):
        return [_ArchivePartition(path, member) for path, member in self.entries]

    def read(self, partition):
        with _open_archive(partition.path) as f, zipfile.ZipFile(f) as zf:
            with zf.open(partition.member) as stream:
                _check_header(stream, self.columns, self.optional,
                              f"{partition.member} in {partition.path}")
            with zf.open(partition.member) as stream:
                yield from _member_batches(stream, self.columns, self.block_size)


class YearlyArchiveSource(DataSource):
    """Spark data source ``yearly_zip_csv``: one partition per (archive, member).

    Options: ``entries`` (JSON list of [archive path, member]), ``columns``
    (JSON list of the text columns to return), ``optional`` (JSON list of
    those that may be missing) and ``block_size``.
    """

    @classmethod
    def name(cls) -> str:
        return "yearly_zip_csv"

    def schema(self):
        return text_schema(json.loads(self.options["columns"]))

    def reader(self, schema):
        return _ArchiveReader(self.options)


def read_annual_archives(spark: SparkSession, folder: str,
                         manifest: Iterable[tuple[int, str, str]] | None = None,
                         columns: Iterable[str] = RAW_TEXT_COLUMNS,
                         optional: Iterable[str] = (),
                         block_size: int = 8 << 20) -> DataFrame:
    """Reads the manifest's member of each archive in ``folder`` into one text table.

    ``manifest`` rows are (year, archive file name, member path); by default
    the US county layout of 1983-2009.  The result has ``columns``, all text,
    one row per data line of the wanted members.  Each archive is one
    partition, opened where the task runs; a missing archive fails the job, and
    so does a missing column unless ``optional`` names it (it is then null).
    """
    ship_package(spark)
    spark.dataSource.register(YearlyArchiveSource)
    rows = list(manifest if manifest is not None else manifest_rows())
    base = folder.rstrip("/")
    entries = [[f"{base}/{archive}", member] for _, archive, member in rows]
    return (spark.read.format(YearlyArchiveSource.name())
            .option("entries", json.dumps(entries))
            .option("columns", json.dumps(list(columns)))
            .option("optional", json.dumps(list(optional)))
            .option("block_size", str(block_size))
            .load())
