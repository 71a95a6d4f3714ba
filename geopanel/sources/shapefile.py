"""ESRI shapefile sets read into a table of polygon rings and attributes.

A set is a main file (``.shp``) of shape records, an index (``.shx``) and a
dBASE table (``.dbf``) with one attribute row per record, all sharing one
file stem.  The layout follows the *ESRI Shapefile Technical Description*
(ESRI, July 1998).

The reader is a Spark data source whose partitions are ranges of record
numbers.  The index gives every record's offset in the main file and the
dBASE table has fixed-length records, so a task seeks straight to its range
in both files and reads nothing else; a large set is read by many tasks and
no file is ever held whole.  Files are opened where the task runs, through
the filesystems pyarrow knows.  Polygon records become
``array<array<struct<x double, y double>>>`` with one ring per part,
vertices in file order; null-shape records give null; records marked deleted
in the dBASE table are skipped.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from geopanel.session import ship_package

GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))

_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_RINGS = pa.list_(pa.list_(_POINT))

# Shape types of the specification that carry rings of vertices.
NULL_SHAPE = 0
POLYGON = 5
POLYLINE = 3

# Attribute fields of census county boundary files and their column names.
COUNTY_ATTRIBUTES = {"GEO_ID": "geo_id", "STATE": "state", "COUNTY": "county",
                     "NAME": "name", "LSAD": "lsad", "CENSUSAREA": "census_area"}
COUNTY_TYPES = {"census_area": "double"}


def _fs(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def parse_record(body: bytes) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Part starts and an (n, 2) vertex array of one shape record; None for a null shape."""
    shape_type, = struct.unpack("<i", body[0:4])
    if shape_type == NULL_SHAPE:
        return None, None
    if shape_type not in (POLYGON, POLYLINE):
        raise ValueError(f"unsupported shape type {shape_type}")
    n_parts, n_points = struct.unpack("<ii", body[36:44])
    starts = np.frombuffer(body, dtype="<i4", count=n_parts, offset=44).astype(np.int64)
    xy = np.frombuffer(body, dtype="<f8", count=2 * n_points,
                       offset=44 + 4 * n_parts).reshape(n_points, 2)
    return starts, xy


def rings_array(parts: list, points: list) -> pa.Array:
    """An Arrow list<list<struct<x, y>>> array from per-record part starts and vertices."""
    record_offsets, ring_offsets = [0], [0]
    xs, ys, valid = [], [], []
    n_vertices = 0
    for starts, xy in zip(parts, points):
        if starts is None:
            valid.append(False)
            record_offsets.append(record_offsets[-1])
            continue
        valid.append(True)
        bounds = list(starts) + [len(xy)]
        for b in bounds[1:]:
            ring_offsets.append(n_vertices + b)
        n_vertices += len(xy)
        xs.append(xy[:, 0])
        ys.append(xy[:, 1])
        record_offsets.append(record_offsets[-1] + len(starts))
    x = np.concatenate(xs) if xs else np.zeros(0)
    y = np.concatenate(ys) if ys else np.zeros(0)
    pts = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], fields=list(_POINT))
    rings = pa.ListArray.from_arrays(pa.array(ring_offsets, pa.int32()), pts)
    mask = pa.array([not v for v in valid], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(record_offsets, pa.int32()), rings, mask=mask)


def _dbf_layout(head: bytes) -> tuple[int, int, int, dict[str, tuple[int, int]]]:
    n_records, header_len, record_len = struct.unpack("<IHH", head[4:12])
    layout, offset, pos = {}, 1, 32
    while head[pos] != 0x0D:
        name = head[pos:pos + 11].split(b"\x00")[0].decode("ascii").upper()
        width = head[pos + 16]
        layout[name] = (offset, width)
        offset += width
        pos += 32
    return n_records, header_len, record_len, layout


class _RecordRange(InputPartition):
    """Records ``start`` (inclusive) to ``end`` (exclusive), 0-based, of one set."""

    def __init__(self, stem: str, start: int, end: int):
        super().__init__((stem, start, end))
        self.stem, self.start, self.end = stem, start, end


class _ShapefileReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"].rstrip("/")
        self.fields = json.loads(options["fields"])
        self.encoding = options.get("encoding", "utf-8")
        self.per_partition = int(options.get("records_per_partition", 100_000))
        self.batch_bytes = int(options.get("batch_bytes", 64 << 20))

    def partitions(self):
        fs, base = _fs(self.folder)
        infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
        stems = sorted(i.path[:-4] for i in infos if i.path.lower().endswith(".shp"))
        out = []
        for stem in stems:
            with fs.open_input_file(stem + ".shx") as f:
                words, = struct.unpack(">i", f.read(28)[24:28])
            n = (words * 2 - 100) // 8
            for start in range(0, max(n, 1), self.per_partition):
                out.append(_RecordRange(stem, start, min(n, start + self.per_partition)))
        return out

    def read(self, partition: _RecordRange) -> Iterator[pa.RecordBatch]:
        fs, _ = _fs(self.folder)
        count = partition.end - partition.start
        if count <= 0:
            return
        with fs.open_input_file(partition.stem + ".shx") as f:
            f.seek(100 + 8 * partition.start)
            index = np.frombuffer(f.read(8 * count), dtype=">i4").reshape(count, 2)
        # A batch ends where its shapes pass the wanted size.
        filled = np.cumsum(index[:, 1].astype(np.int64) * 2) // self.batch_bytes
        edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), count]
        for a, b in pairwise(edges):
            yield self._batch(fs, partition.stem, partition.start + a, index[a:b])

    def _batch(self, fs, stem: str, start: int, index: np.ndarray) -> pa.RecordBatch:
        """The records from ``start`` on whose places in the geometry file ``index`` gives."""
        count = len(index)
        parts, points = [], []
        with fs.open_input_file(stem + ".shp") as f:
            for offset, words in index:
                f.seek(int(offset) * 2 + 8)
                starts, xy = parse_record(f.read(int(words) * 2))
                parts.append(starts)
                points.append(xy)
        with fs.open_input_file(stem + ".dbf") as f:
            header_len, = struct.unpack("<H", f.read(10)[8:10])
            f.seek(0)
            _, header_len, record_len, layout = _dbf_layout(f.read(header_len))
            f.seek(header_len + record_len * start)
            block = f.read(record_len * count)
        keep, values = [], [[] for _ in self.fields]
        for i in range(count):
            rec = block[i * record_len:(i + 1) * record_len]
            if rec[:1] == b"*":
                continue
            keep.append(i)
            for j, name in enumerate(self.fields):
                if name.upper() not in layout:
                    values[j].append(None)
                    continue
                a, w = layout[name.upper()]
                text = rec[a:a + w].decode(self.encoding).strip()
                values[j].append(text or None)
        geometry = rings_array([parts[i] for i in keep], [points[i] for i in keep]).cast(_RINGS)
        arrays = [pa.array(v, pa.string()) for v in values] + [geometry]
        return pa.RecordBatch.from_arrays(arrays, names=[*self.fields, "geometry"])


class ShapefileSource(DataSource):
    """Spark data source ``esri_shapefile``: shapefile sets under ``path``.

    Options: ``fields`` (JSON list of dBASE field names, returned as text),
    ``records_per_partition`` and ``encoding`` of the dBASE text.
    """

    @classmethod
    def name(cls) -> str:
        return "esri_shapefile"

    def schema(self):
        fields = json.loads(self.options["fields"])
        return T.StructType([T.StructField(f, T.StringType()) for f in fields]
                            + [T.StructField("geometry", GEOMETRY_TYPE)])

    def reader(self, schema):
        return _ShapefileReader(self.options)


def read_shapefiles(spark: SparkSession, folder: str,
                    attributes: Mapping[str, str] = COUNTY_ATTRIBUTES,
                    types: Mapping[str, str] = COUNTY_TYPES,
                    encoding: str = "utf-8",
                    records_per_partition: int = 100_000) -> DataFrame:
    """All shapefile sets under ``folder``: one row per (not deleted) record.

    ``attributes`` maps dBASE field names to output columns (text unless
    ``types`` names another type); ``geometry`` holds the rings.
    """
    ship_package(spark)
    spark.dataSource.register(ShapefileSource)
    raw = (spark.read.format(ShapefileSource.name())
           .option("fields", json.dumps(list(attributes)))
           .option("encoding", encoding)
           .option("records_per_partition", str(records_per_partition))
           .load(folder))
    cols = []
    for field, name in attributes.items():
        c = F.col(field)
        if name in types:
            c = c.cast(types[name])
        cols.append(c.alias(name))
    return raw.select(*cols, "geometry")
