"""Lighter boundaries that still fit together: vertices go, borders stay shared.

Boundaries are cut into lines where more than two border segments meet.  A line
that two neighbours share is one row, so both lose the same vertices.  Every line
is thinned in a task of its own.  Lines that would then cross one another get all
their vertices back and are thinned again, each with the lines around it in view and
never at the same time as one of them.  A line that is held up by another gets its
turn again when that one has changed.

Distances are measured on the equal-area map, crossings in degrees.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.functions import project_geometry
from geopanel.session import checkpoint_dir, ship_package

# Side of the grid cells through which lines near one another are found, in degrees.
CELL = 0.1
_COORDINATES = ["lon", "lat", "x", "y"]
_ARRAYS = ", ".join(f"{c} array<double>" for c in _COORDINATES)
_SEGMENT = ["px", "py", "qx", "qy"]


def crossed(p: np.ndarray, q: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Which segments (rows px, py, qx, qy) the one from ``p`` to ``q`` crosses inside both."""
    def side(ax, ay, bx, by, x, y):
        return (bx - ax) * (y - ay) - (by - ay) * (x - ax)

    sx, sy, tx, ty = segments.T
    return (side(*p, *q, sx, sy) * side(*p, *q, tx, ty) < 0) \
        & (side(sx, sy, tx, ty, *p) * side(sx, sy, tx, ty, *q) < 0)


def _farthest(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> float:
    """Greatest distance of the points from the segment between ``a`` and ``b``."""
    along = b - a
    length = along @ along
    t = np.clip((points - a) @ along / length, 0, 1) if length else np.zeros(len(points))
    return float(np.hypot(*(points - a - t[:, None] * along).T).max())


def thin(degrees: np.ndarray, metres: np.ndarray, kept: np.ndarray, stays: np.ndarray,
         least: int, loop: bool, others: np.ndarray, tolerance: float) -> tuple[np.ndarray, bool]:
    """Drops vertices of one line until none can go; the one that moves the line least goes first.

    ``kept`` marks the vertices it has now, ``stays`` those that may not go, and
    ``least`` vertices remain.  New segments cross neither the line itself nor
    ``others``.  Returns the vertices left and whether ``others`` held any of them up.
    """
    n, kept = len(degrees), kept.copy()
    index = np.flatnonzero(kept)
    before, after = np.full(n, -1), np.full(n, -1)
    after[index[:-1]], before[index[1:]] = index[1:], index[:-1]
    if loop:
        after[index[-1]], before[index[0]] = index[0], index[-1]
    own = np.full((n, 4), np.nan)
    linked = np.flatnonzero(after >= 0)
    own[linked] = np.hstack([degrees[linked], degrees[after[linked]]])
    left = len(index)

    def candidate(v: int) -> tuple[float, int, int, int]:
        a, b = int(before[v]), int(after[v])
        between = np.arange(a + 1, b if b > a else b + n) % n
        return _farthest(metres[between], metres[a], metres[b]), int(v), a, b

    again, held = True, False
    while again:
        again = held = stopped = False
        heap = [candidate(v) for v in np.flatnonzero(kept & ~stays)] if left > least else []
        heapq.heapify(heap)
        while heap and left > least:
            error, v, a, b = heapq.heappop(heap)
            if error > tolerance:
                break
            if not kept[v] or before[v] != a or after[v] != b:
                continue
            by_others = crossed(degrees[a], degrees[b], others).any()
            if by_others or crossed(degrees[a], degrees[b], own).any():
                held, stopped = held or bool(by_others), True
                continue
            kept[v], after[a], before[b] = False, b, a
            own[v], own[a] = np.nan, np.concatenate([degrees[a], degrees[b]])
            left -= 1
            again = True
            for u in (a, b):
                if not stays[u]:
                    heapq.heappush(heap, candidate(u))
        # Without a crossing in the way, every vertex left is too far off.
        again = again and stopped
    return kept, held


def _cut(ring: np.ndarray, corners: np.ndarray) -> Iterator[tuple[np.ndarray, bool, bool]]:
    """Vertex numbers of a ring's lines, each in one order for all rings; whether that is
    the ring's own, and whether the line is closed."""
    n = len(ring)
    points = [tuple(p) for p in ring[:, :2].tolist()]
    if len(corners) < 2:
        start = corners[0] if len(corners) else min(range(n), key=points.__getitem__)
        at = (start + np.arange(n)) % n
        forward = n < 3 or points[at[1]] <= points[at[-1]]
        yield at if forward else np.concatenate([at[:1], at[:0:-1]]), forward, True
        return
    for a, b in zip(corners, np.append(corners[1:], corners[0] + n), strict=True):
        at = np.arange(a, b + 1) % n
        closed = points[at[0]] == points[at[-1]]
        if closed:
            at = at[:-1]
            forward = len(at) < 3 or points[at[1]] <= points[at[-1]]
            yield at if forward else np.concatenate([at[:1], at[:0:-1]]), forward, True
        else:
            forward = points[at[0]] < points[at[-1]]
            yield at if forward else at[::-1], forward, False


def _lines_of_rings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for r in frame.itertuples(index=False):
            ring = np.stack([getattr(r, c) for c in _COORDINATES], axis=1) + 0.0
            corners = np.array(sorted(r.corners) if r.corners is not None else [], dtype=int)
            lines = []
            for at, forward, closed in _cut(ring, corners):
                part = np.ascontiguousarray(ring[at].T)
                name = hashlib.sha256(part[:2].tobytes() + bytes([closed])).hexdigest()
                lines.append((name, forward, closed, closed and len(corners) > 0, *part))
            for k, line in enumerate(lines):
                facing = lines[1 - k][0] if len(lines) == 2 and not line[2] else None
                rows.append((r.geo_id, r.shape, r.ring_no, k, facing, *line))
        yield pd.DataFrame(rows, columns=["geo_id", "shape", "ring_no", "line_no", "facing", "line",
                                          "forward", "closed", "cornered", *_COORDINATES])


def _thinned(row, others: np.ndarray, tolerance: float) -> tuple[np.ndarray, bool]:
    degrees, metres = np.stack([row.lon, row.lat], axis=1), np.stack([row.x, row.y], axis=1)
    kept, stays = np.zeros((2, len(degrees)), dtype=bool)
    kept[row.kept] = True
    if not row.closed:
        stays[[0, -1]] = True
    stays[0] |= row.cornered
    kept, held = thin(degrees, metres, kept, stays, row.least, row.closed, others, tolerance)
    return np.flatnonzero(kept), held


def _thin_alone(tolerance: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["kept"] = [_thinned(r, np.empty((0, 4)), tolerance)[0]
                             for r in frame.itertuples(index=False)]
            yield frame
    return run


def _cells(segments: np.ndarray, pad: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment number and cell for every grid cell that a segment's extent touches."""
    low = np.floor((np.minimum(segments[:, :2], segments[:, 2:]) - pad) / CELL).astype(int)
    high = np.floor((np.maximum(segments[:, :2], segments[:, 2:]) + pad) / CELL).astype(int)
    wide, tall = (high - low + 1).T
    count = wide * tall
    owner = np.repeat(np.arange(len(segments)), count)
    k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return owner, low[owner, 0] + k % wide[owner], low[owner, 1] + k // wide[owner]


def _segments_in_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Current segments of the lines; ``drawn`` ones were there from the start."""
    for frame in frames:
        parts = [pd.DataFrame(columns=["line", "drawn", *_SEGMENT, "cx", "cy"])]
        for r in frame.itertuples(index=False):
            at = np.append(r.kept, r.kept[0]) if r.closed else r.kept
            points = np.stack([r.lon, r.lat], axis=1)
            segments = np.hstack([points[at[:-1]], points[at[1:]]])
            owner, cx, cy = _cells(segments)
            part = pd.DataFrame(segments[owner], columns=_SEGMENT)
            parts.append(part.assign(line=r.line, cx=cx, cy=cy,
                                     drawn=((np.diff(at) % len(points)) == 1)[owner]))
        yield pd.concat(parts[1:] or parts)[["line", "drawn", *_SEGMENT, "cx", "cy"]]


def _in_cells(lines: DataFrame) -> DataFrame:
    return lines.select("line", "lon", "lat", "closed", "kept").mapInPandas(
        _segments_in_cells, "line string, drawn boolean, px double, py double, qx double, "
        "qy double, cx long, cy long")


def _new_crossings(cell: pd.DataFrame) -> pd.DataFrame:
    """Lines of which a segment crosses one of another line, unless both were there before."""
    segments, line = cell[_SEGMENT].to_numpy(), cell["line"].to_numpy()
    found: set[str] = set()
    for k in np.flatnonzero(~cell["drawn"].to_numpy(dtype=bool)):
        met = crossed(segments[k, :2], segments[k, 2:], segments) & (line != line[k])
        if met.any():
            found.update([line[k], *line[met]])
    return pd.DataFrame({"line": sorted(found)}, dtype=object)


def _reach(tolerance: float):
    """Cells that a line can come to lie in while it is thinned."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [pd.DataFrame({"line": [], "cx": [], "cy": []})]
            for r in frame.itertuples(index=False):
                points, metres = np.stack([r.lon, r.lat], axis=1), np.stack([r.x, r.y], axis=1)
                if r.closed:
                    points, metres = np.vstack([points, points[:1]]), np.vstack([metres, metres[:1]])
                size = np.hypot(*np.diff(metres, axis=0).T)
                scale = np.hypot(*np.diff(points, axis=0).T)[size > 0] / size[size > 0]
                pad = 2 * tolerance * scale.max(initial=0)
                _, cx, cy = _cells(np.hstack([points[:-1], points[1:]]), pad)
                parts.append(pd.DataFrame({"line": r.line, "cx": cx, "cy": cy}).drop_duplicates())
            yield pd.concat(parts[1:] or parts)
    return run


def _thin_among_others(tolerance: float):
    def run(line: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        row = next(line.itertuples(index=False))
        kept, held = _thinned(row, others[_SEGMENT].to_numpy(dtype=float), tolerance)
        return pd.DataFrame({"line": [row.line], "now": [kept], "held": [held],
                             "changed": [len(kept) < len(row.kept)]})
    return run


def _with_kept(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """``lines`` with the vertices that ``changes`` (``line, now``) gives some of them."""
    return lines.join(changes.select("line", "now"), "line", "left") \
        .withColumn("kept", F.coalesce("now", "kept")).drop("now")


def _take_turns(lines: DataFrame, waiting: DataFrame, tolerance: float) -> DataFrame:
    """Thins the ``waiting`` lines, never two near one another at once, until none can lose more."""
    reach = lines.join(waiting, "line", "left_semi").select("line", "closed", *_COORDINATES) \
        .mapInPandas(_reach(tolerance), "line string, cx long, cy long").checkpoint()
    held = waiting.limit(0)
    while not waiting.isEmpty():
        near = reach.join(waiting, "line", "left_semi")
        first = near.groupBy("cx", "cy").agg(F.min("line").alias("first"))
        turn = near.join(first, ["cx", "cy"]).groupBy("line") \
            .agg(F.every(F.col("line") == F.col("first")).alias("free")).where("free").select("line")
        turn = turn.checkpoint()
        own = lines.join(turn, "line", "left_semi")
        # Of two lines that close a ring between them, one keeps a vertex on its way.
        bare = own.select("line", F.explode("facing").alias("other")).join(
            lines.where(F.size("kept") == 2).select(F.col("line").alias("other")), "other", "left_semi") \
            .select("line", F.lit(3).alias("needs")).distinct()
        own = own.join(bare, "line", "left").withColumn(
            "least", F.when(F.col("closed"), 3).otherwise(F.coalesce("needs", F.lit(2)))).drop("needs")
        around = _in_cells(lines).withColumnRenamed("line", "other") \
            .join(reach.join(turn, "line", "left_semi"), ["cx", "cy"]).where("other <> line") \
            .select("line", *_SEGMENT).distinct()
        done = own.groupBy("line").cogroup(around.groupBy("line")).applyInPandas(
            _thin_among_others(tolerance),
            "line string, now array<int>, held boolean, changed boolean").checkpoint()
        lines = _with_kept(lines, done).checkpoint()
        moved = reach.join(done.where("changed"), "line", "left_semi").select("cx", "cy").distinct()
        held = held.join(turn, "line", "left_anti")
        freed = reach.join(held, "line", "left_semi").join(moved, ["cx", "cy"], "left_semi").select("line")
        waiting = waiting.join(turn, "line", "left_anti").union(freed).distinct().checkpoint()
        held = held.join(waiting, "line", "left_anti") \
            .union(done.where("held").select("line")).checkpoint()
    return lines


def _rings(shapes: DataFrame) -> DataFrame:
    """One row per ring, without its last vertex and repeats in a row, with its corners."""
    both = shapes.withColumn("flat", project_geometry("geometry")).select(
        "geo_id", "shape", F.posexplode(F.arrays_zip("geometry", "flat")).alias("ring_no", "r"))
    points = F.zip_with("r.geometry", "r.flat", lambda d, m: F.struct(
        d["x"].alias("lon"), d["y"].alias("lat"), m["x"].alias("x"), m["y"].alias("y")))
    following = F.concat(F.slice("v", 2, F.size("v")), F.slice("v", 1, 1))
    # The first vertex stands again at the end, so each one equal to the next goes.
    rings = both.select("geo_id", "shape", "ring_no", points.alias("v")).where(F.size("v") > 0) \
        .withColumn("w", following) \
        .withColumn("v", F.when(F.size(F.array_distinct("v")) == 1, F.slice("v", 1, 1)).otherwise(
            F.transform(F.filter(F.arrays_zip("v", "w"), lambda p: p["v"] != p["w"]),
                        lambda p: p["v"]))).drop("w").checkpoint()

    def place(v):
        return F.struct(v["lon"].alias("lon"), v["lat"].alias("lat"))

    before = F.concat(F.slice("v", F.size("v"), 1), F.slice("v", 1, F.size("v") - 1))
    steps = rings.select("geo_id", "shape", "ring_no", F.posexplode(
        F.arrays_zip(F.col("v").alias("v"), before.alias("a"), following.alias("b"))).alias("at", "s"))
    meets = steps.select(place(F.col("s.v")).alias("vertex"), place(F.col("s.a")).alias("a"),
                         place(F.col("s.b")).alias("b"),
                         F.struct("geo_id", "shape", "ring_no", "at").alias("user"))
    # A vertex at which a ring turns back has one neighbour there; it stays as well.
    corners = meets.groupBy("vertex").agg(
        F.collect_set(F.sort_array(F.array("a", "b"))).alias("ways"),
        F.some(F.col("a") == F.col("b")).alias("turns"), F.collect_list("user").alias("users")) \
        .where(F.col("turns") | (F.size(F.array_distinct(F.flatten("ways"))) != 2)) \
        .select(F.explode("users").alias("u")).groupBy("u.geo_id", "u.shape", "u.ring_no") \
        .agg(F.collect_list("u.at").alias("corners"))
    return rings.join(corners, ["geo_id", "shape", "ring_no"], "left").select(
        "geo_id", "shape", "ring_no", "corners", *[F.col("v")[c].alias(c) for c in _COORDINATES])


def simplified_boundaries(shapes: DataFrame, tolerance: float = 500.0) -> DataFrame:
    """``geo_id`` and ``geometry`` of every boundary, with as few vertices as the rules allow.

    Rings only lose vertices, and at least three stay.  A vertex goes from all
    boundaries that have it or from none; those at which more than two border segments
    meet stay.  What goes lies within ``tolerance`` metres of the segment that replaces
    it, and no segments cross that did not before.  No vertex left could go on its own.

    A null or empty geometry stays as it is.  Repeated rows give repeated rows.
    """
    spark = shapes.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    keyed = shapes.select(F.col("geo_id").alias("name"), F.coalesce("geo_id", F.lit("")).alias("geo_id"),
                          "geometry", F.xxhash64("geometry").alias("shape"))
    different = keyed.drop("name").where("geometry is not null").dropDuplicates(["geo_id", "shape"])
    pieces = _rings(different).mapInPandas(
        _lines_of_rings, "geo_id string, shape long, ring_no int, line_no int, facing string, "
        f"line string, forward boolean, closed boolean, cornered boolean, {_ARRAYS}").checkpoint()
    lines = pieces.groupBy("line").agg(
        *[F.first(c).alias(c) for c in ("closed", *_COORDINATES)],
        F.max("cornered").alias("cornered"), F.collect_set("facing").alias("facing"))
    every = F.sequence(F.lit(0), F.size("lon") - 1)
    lines = lines.withColumn("kept", every).withColumn(
        "least", F.when(F.col("closed"), 3).when(F.size("facing") > 0, 3).otherwise(2))
    # Thinning costs far more than moving the few lines, so they are spread by number.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    alone = lines.repartition(n, "line").mapInPandas(_thin_alone(tolerance), lines.schema)
    lines = alone.drop("least").checkpoint()

    restored = lines.select("line").limit(0)
    while True:
        crossing = _in_cells(lines).groupBy("cx", "cy").applyInPandas(_new_crossings, "line string") \
            .distinct().join(restored, "line", "left_anti").checkpoint()
        if crossing.isEmpty():
            break
        restored = restored.union(crossing).checkpoint()
        lines = _with_kept(lines, lines.join(crossing, "line", "left_semi")
                           .select("line", every.alias("now"))).checkpoint()
    last_one = lines.where((F.size("facing") > 0) & (F.size("kept") == 3)).select("line")
    lines = _take_turns(lines, restored.union(last_one).distinct().checkpoint(), tolerance)

    left = lines.select("line", "closed", F.transform("kept", lambda i: F.struct(
        F.get("lon", i).alias("x"), F.get("lat", i).alias("y"))).alias("p"))
    back = F.when(F.col("closed"), F.concat(F.slice("p", 1, 1), F.reverse(F.slice("p", 2, F.size("p"))))) \
        .otherwise(F.reverse("p"))
    path = pieces.select("geo_id", "shape", "ring_no", "line_no", "line", "forward").join(left, "line") \
        .withColumn("p", F.when(F.col("forward"), F.col("p")).otherwise(back)) \
        .withColumn("p", F.when(F.col("closed"), F.col("p")).otherwise(F.slice("p", 1, F.size("p") - 1)))
    rings = path.groupBy("geo_id", "shape", "ring_no").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("line_no", "p"))), lambda s: s["p"])).alias("ring")) \
        .withColumn("ring", F.concat("ring", F.slice("ring", 1, 1)))
    drawn = rings.groupBy("geo_id", "shape").agg(
        F.map_from_entries(F.collect_list(F.struct("ring_no", "ring"))).alias("rings"))
    return keyed.join(drawn, ["geo_id", "shape"], "left").select(F.col("name").alias("geo_id"), F.when(
        F.col("rings").isNull(), F.col("geometry")).otherwise(F.transform(
            "geometry", lambda ring, k: F.coalesce(F.col("rings")[k], ring))).alias("geometry"))
