"""Exact top-k inner products by reading sorted lists, without random access.

A block of candidate vectors is a set of lists, one per component, sorted by
value.  A query reads each list from the end that helps it: from the top where
its own component is positive, from the bottom where it is negative.  Lists that
can change its scores most are read whole, the others in part.  What has been read
gives every candidate an upper bound on its score, and the best candidates so far a
lower bound on the k-th best.  Once few outsiders can still reach that, reading
stops and their scores are resolved.  A block of queries reads together, so the
bounds of all its pairs are a few matrix products, and what a query has found in
one block of candidates is its lower bound in the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.session import ship_package

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 1_024
_QUERIES_AT_ONCE = 128
_BLOCKS_IN_A_ROW = 8
# Share of the lists that is read whole, and how far the others are read, step by step.
_STEPS = ((0.25, 0.125), (0.5, 0.25), (0.75, 0.5))
# Reading stops when this share of the candidates is left to resolve.
_FEW = 1 / 6
_EXACT_IN_DOUBLES = 1 << 53


def _pack(scale: int, block: int):
    """Gathers vectors into blocks of equal width: ids and scaled whole-number components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def packed(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            rows.sort(key=lambda r: r[0])
            ids = np.array([i for i, _ in rows], dtype=np.int64)
            values = np.floor(scale * np.array([v for _, v in rows], dtype=np.float64))
            small = np.abs(values).max(initial=0) < 1 << 15
            return pa.RecordBatch.from_arrays(
                [pa.array([len(rows[0][1])], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([values.astype(np.int16 if small else np.int64).tobytes()], pa.binary())],
                ["width", "ids", "components"])

        for batch in batches:
            vectors = batch.column(1)
            for i, v in zip(batch.column(0).to_pylist(), vectors, strict=True):
                v = v.values.to_numpy(zero_copy_only=False)
                if len(v):
                    rows = waiting.setdefault(len(v), [])
                    rows.append((i, v))
                    if len(rows) == block:
                        yield packed(waiting.pop(len(v)))
        for rows in waiting.values():
            yield packed(rows)
    return run


def _unpacked(ids: bytes, components: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    wide = len(components) == 8 * width * len(names)
    values = np.frombuffer(components, np.int64 if wide else np.int16)
    return names, values.reshape(len(names), width)


def _best(scores: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their rows, best first; the first row among equals."""
    if len(rows) > k:
        high = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
        scores, rows = scores[high], rows[high]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order].astype(np.int64)


def top_in_block(queries: np.ndarray, vectors: np.ndarray, k: int, bars: np.ndarray | None = None
                 ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each query, the rows of its ``k`` best vectors and their scores, best first.

    Rows are in order of preference for ties.  Scores under a query's ``bars`` are of no
    use to it and may be missing.  Also returns which queries stopped before they had
    read all lists to the end.
    """
    n, width = vectors.shape
    early = np.zeros(len(queries), dtype=bool)
    reach = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * width
    if reach >= _EXACT_IN_DOUBLES:
        scores = queries.astype(object) @ vectors.T.astype(object)
        ranked = [sorted(range(n), key=lambda i, s=s: (-s[i], i))[:k] for s in scores]
        return [(np.array(r), s[r]) for r, s in zip(ranked, scores, strict=True)], early
    kind = np.float32 if reach < 1 << 24 else np.float64
    x, q = vectors.astype(kind), queries.astype(kind)
    bars = np.full(len(q), -np.inf) if bars is None else bars.astype(np.float64)
    lists = np.sort(x, axis=0)
    # A list matters as much as the scores can differ by it.
    place = (-np.abs(q) * (lists[-1] - lists[0])).argsort(axis=1).argsort(axis=1)
    found: list = [None] * len(q)
    open_ = np.arange(len(q))
    for whole, part in _STEPS if n > k else ():
        depth = max(1, int(part * n))
        read = np.where(place[open_] < whole * width, q[open_], 0)
        rest = q[open_] - read
        # Below the depth reached, a value is at most the last one read.
        upper = read @ x.T + np.maximum(rest, 0) @ np.maximum(x, lists[n - depth]).T \
            + np.minimum(rest, 0) @ np.minimum(x, lists[depth - 1]).T
        leaders = np.argpartition(upper, n - k, axis=1)[:, n - k:]
        reached = np.einsum("qkw,qw->qk", x[leaders], q[open_]).min(axis=1)
        bars[open_] = np.maximum(bars[open_], reached)
        inside = upper >= bars[open_, None]
        stop = inside.sum(axis=1) <= max(k, _FEW * n)
        for i, rows in zip(open_[stop], inside[stop], strict=True):
            left = np.flatnonzero(rows)
            found[i] = _best(x[left] @ q[i], left, k)
        early[open_[stop]] = True
        open_ = open_[~stop]
        if not len(open_):
            return found, early
    for i, scores in zip(open_, q[open_] @ x.T, strict=True):
        found[i] = _best(scores, np.arange(n), k)
    return found, early


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best scores so far of the queries that this task has seen.  A query can find
        # itself, so one more than asked for is looked for.
        best: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != row["q_width"]:
                    continue
                ids, x = _unpacked(row["ids"], row["components"], row["width"])
                q_ids, q = _unpacked(row["q_ids"], row["q_components"], row["q_width"])
                known = best.setdefault(row["q_ids"], np.full((len(q), k + 1), -np.inf))
                for start in range(0, len(q), _QUERIES_AT_ONCE):
                    part = slice(start, start + _QUERIES_AT_ONCE)
                    found, _ = top_in_block(q[part], x, k + 1, known[part, 0])
                    names, hits, scores = [], [], []
                    for i, (rows, s) in enumerate(found, start):
                        known[i] = np.sort(np.concatenate([known[i], s.astype(np.float64)]))[-k - 1:]
                        other = np.flatnonzero(ids[rows] != q_ids[i])[:k]
                        names.append(np.full(len(other), q_ids[i]))
                        hits.append(ids[rows][other])
                        scores.append(s[other].astype(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in (names, hits, scores)],
                        ["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query``
    holds are the queries, and every other vector is a candidate for each.
    Components count as ``floor(scale * x)``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores go by the smaller vec_id.

    Vectors that are null, empty or hold a null or non-finite component, and
    rows without a vec_id, take no part.  Rows that repeat a vec_id count once,
    with their smallest vector.  Vectors of different lengths are not compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v) < F.lit(float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("wanted")) \
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("wanted").alias("wanted"))
    size = rows.agg(F.count("*").alias("all"), F.count_if("wanted").alias("wanted")).first()

    def blocks(part: DataFrame, block: int, tasks: int) -> DataFrame:
        return part.select("vec_id", "embedding").repartition(max(1, tasks)) \
            .mapInArrow(_pack(scale, block), "width int, ids binary, components binary")

    # Once there is work for all tasks, each goes through several blocks of candidates.
    n = -(-size["all"] // CANDIDATE_BLOCK)
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = blocks(rows, CANDIDATE_BLOCK, max(-(-n // _BLOCKS_IN_A_ROW), min(n, spread)))
    queries = blocks(rows.where("wanted"), QUERY_BLOCK, -(-size["wanted"] // QUERY_BLOCK)) \
        .toDF("q_width", "q_ids", "q_components")
    # Blocks of the stated queries against blocks of all rows.
    hits = candidates.crossJoin(queries) \
        .mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
