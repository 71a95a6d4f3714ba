"""Which land moved between codes from one year to another, from boundaries alone.

Boundaries of the two years that may overlap are found through a coarse grid
over their extents; only pairs whose extents overlap are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions import code_concat, project_geometry, year_text
from geopanel.operators.maps import boundaries_by_year
from geopanel.operators.outlines import crossings
from geopanel.session import ship_package

# Side of a grid cell in metres, about the size of a county.
CELL_METRES = 50_000.0
# Places where edges meet a band that are worked on together.
_CUTS_AT_ONCE = 1 << 20


def edges_of(geometry: list) -> np.ndarray:
    """Rows (px, py, qx, qy) of all ring segments that aren't level."""
    rings = [np.array([[p["x"], p["y"]] for p in ring]) for ring in geometry if len(ring) > 1]
    if not rings:
        return np.empty((0, 4))
    e = np.concatenate([np.hstack([r[:-1], r[1:]]) for r in rings])
    return e[e[:, 1] != e[:, 3]]


def common_area(a: np.ndarray, b: np.ndarray) -> float:
    """Area that two boundaries share; clockwise rings enclose land, others cut holes.

    The plane is cut into level bands at every vertex and crossing.  Within a
    band no edges cross, so the land of both lies in trapezoids between
    neighbouring edges.
    """
    if not len(a) or not len(b):
        return 0.0
    # Only where both extents overlap can there be crossings or common land.
    low = np.maximum(*[np.minimum(e[:, :2], e[:, 2:]).min(axis=0) for e in (a, b)])
    high = np.minimum(*[np.maximum(e[:, :2], e[:, 2:]).max(axis=0) for e in (a, b)])
    near = [e[((np.maximum(e[:, :2], e[:, 2:]) >= low) & (np.minimum(e[:, :2], e[:, 2:]) <= high))
              .all(axis=1)] for e in (a, b)]
    if not len(near[0]) or not len(near[1]):
        # One may lie wholly inside the other, away from its edges.
        met = np.empty(0)
    else:
        met = crossings(*near)[2][:, 1]
    edges = np.concatenate([a, b])
    levels = np.unique(np.concatenate([edges[:, 1], edges[:, 3], met]))
    levels = levels[(levels >= low[1]) & (levels <= high[1])]
    if len(levels) < 2:
        return 0.0
    middle, height = (levels[1:] + levels[:-1]) / 2, np.diff(levels)
    # A clockwise ring runs up on its left side and down on its right.
    step = np.where(edges[:, 3] > edges[:, 1], 1, -1)
    of_a = np.arange(len(edges)) < len(a)
    slope = (edges[:, 2] - edges[:, 0]) / (edges[:, 3] - edges[:, 1])
    # The bands that each edge runs through.
    first = np.searchsorted(middle, np.minimum(edges[:, 1], edges[:, 3]), side="right")
    last = np.searchsorted(middle, np.maximum(edges[:, 1], edges[:, 3]), side="left")
    cuts = np.cumsum(np.bincount(first, minlength=len(middle) + 1)
                     - np.bincount(last, minlength=len(middle) + 1))[:-1]
    chunk = np.cumsum(cuts) // _CUTS_AT_ONCE
    starts = np.flatnonzero(np.concatenate([[True], np.diff(chunk) > 0, [True]]))
    total = 0.0
    for i, j in zip(starts[:-1], starts[1:], strict=True):
        low, high = np.clip(first, i, j), np.clip(last, i, j)
        n = np.maximum(high - low, 0)
        edge = np.repeat(np.arange(len(edges)), n)
        band = np.arange(len(edge)) + np.repeat(low - (np.cumsum(n) - n), n)
        x = edges[edge, 0] + (middle[band] - edges[edge, 1]) * slope[edge]
        order = np.lexsort((x, band))
        edge, band, x = edge[order], band[order], x[order]
        both = np.ones(len(x), dtype=bool)
        for own in (of_a, ~of_a):
            passed = np.concatenate([[0], np.cumsum(step[edge] * own[edge])])
            both &= passed[1:] > passed[np.searchsorted(band, band)]
        inside = both[:-1] & (band[1:] == band[:-1])
        total += float((np.diff(x) * height[band[:-1]])[inside].sum())
    return total


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    measured, whole = None, 0.0
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            a, b = edges_of(row["from_geometry"]), edges_of(row["to_geometry"])
            if row["from_fips"] != measured:
                measured, whole = row["from_fips"], common_area(a, a)
            rows.append(common_area(a, b) / whole if whole else 0.0)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.float64())],
                                         ["from_fips", "to_fips", "share"])


def _extents(shapes: DataFrame) -> DataFrame:
    """Every grid cell that a boundary's extent touches, with the extent."""
    points = F.flatten("geometry")
    xs, ys = F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])

    def cells(low: str, high: str) -> F.Column:
        return F.explode(F.sequence(F.floor(F.col(low) / CELL_METRES), F.floor(F.col(high) / CELL_METRES)))

    extent = F.struct(F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
                      F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1"))
    return shapes.select("fips", extent.alias("extent")).where("extent.x0 is not null") \
        .select("fips", "extent", cells("extent.x0", "extent.x1").alias("cx")) \
        .select("fips", "extent", "cx", cells("extent.y0", "extent.y1").alias("cy"))


def overlap_shares(versions: DataFrame, from_year: int, to_year: int,
                   least: float = 0.0001) -> DataFrame:
    """How each boundary of one year is spread over the boundaries of another.

    Returns ``from_fips, to_fips, share``: the part of the first boundary's area
    that the second covers, where it is at least ``least``.
    """
    ship_package(versions.sparkSession)
    # Measuring costs far more than moving the few rows, so they are spread by number.
    n = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = boundaries_by_year(versions)
    shapes = versions.where(F.col("geometry").isNotNull()) \
        .select("version_id", code_concat("state", "county").alias("fips"),
                project_geometry("geometry").alias("geometry"))

    def in_year(year: int) -> DataFrame:
        own = chosen.where(F.col("year") == year_text(F.lit(year))).select("version_id")
        return shapes.join(own, "version_id", "left_semi").select("fips", "geometry")

    old, new = in_year(from_year), in_year(to_year)
    pairs = _extents(old).withColumnsRenamed({"fips": "from_fips", "extent": "a"}) \
        .join(_extents(new).withColumnsRenamed({"fips": "to_fips", "extent": "b"}), ["cx", "cy"]) \
        .where("a.x0 < b.x1 and b.x0 < a.x1 and a.y0 < b.y1 and b.y0 < a.y1") \
        .select("from_fips", "to_fips").distinct()
    return pairs.join(old.toDF("from_fips", "from_geometry"), "from_fips") \
        .join(new.toDF("to_fips", "to_geometry"), "to_fips") \
        .select("from_fips", "to_fips", "from_geometry", "to_geometry") \
        .repartition(n, "from_fips").sortWithinPartitions("from_fips") \
        .mapInArrow(_shares, "from_fips string, to_fips string, share double") \
        .where(F.col("share") >= least)
