"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

Each document becomes the set of its distinct word shingles.  Min-max hashing
keeps both the minimum and the maximum of the set under every permutation, so
``n`` hash functions give a signature of ``2 n`` values, each of which agrees
between two sets with a probability equal to their Jaccard similarity.
Signatures are cut into bands; documents that share a band fall into one
candidate cluster.  Inside a cluster, links are decided on the full sets.

At 20 + 20 bands of 6 values, a pair at similarity 0.8 shares no band with
probability 5e-6; more similar pairs are missed more rarely still.

Skew: documents with equal sets are first reduced to one by an aggregation
with map-side combining, so copies never meet in one task.  A cluster of
near copies is compared in blocks of bounded size, every pair of blocks in a
task of its own.  No step lists all pairs of a group: a task returns a
spanning forest of the links it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm import hashing
from geopanel.operators.lineage import connected_components
from geopanel.session import checkpoint_dir, ship_package

BAND_ROWS = 6
BANDS_PER_SIDE = 20
_CHUNK = 4096


def shingle_set(data: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the ``size``-word shingles of a lower-cased text, sorted.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    lowered = hashing.lower_ascii(data)
    words = hashing.word_hashes(lowered, *hashing.word_bounds(lowered))
    if not len(words):
        return words
    return np.unique(hashing.window_hashes(words, min(size, len(words))))


def _permutations(n: int) -> np.ndarray:
    """Odd multipliers, one per permutation."""
    return hashing.mix(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def min_max_signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Minimum (row 0) and maximum (row 1) of the set under every permutation."""
    out = np.empty((2, len(permutations)), dtype=np.uint64)
    out[0], out[1] = np.iinfo(np.uint64).max, 0
    for i in range(0, len(shingles), _CHUNK):
        v = permutations[:, None] * shingles[None, i:i + _CHUNK]
        v ^= v >> np.uint64(32)
        v *= permutations[0]
        np.minimum(out[0], v.min(axis=1), out=out[0])
        np.maximum(out[1], v.max(axis=1), out=out[1])
    return out


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` values; minima and maxima make separate bands."""
    values = hashing.mix(signature.reshape(-1, rows))
    keys = np.arange(1, len(values) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = hashing.mix(keys * np.uint64(31) + values[:, k])
    return keys


def _describe(size: int, permutations: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            n, digests, offsets, keys = [], [], [0], []
            for data in hashing.byte_views(batch.column(1)):
                s = shingle_set(data, size) if data is not None else np.empty(0, np.uint64)
                n.append(len(s))
                digests.append(np.array([s.sum(), hashing.mix(s).sum()], dtype=np.uint64).tobytes())
                if len(s):
                    keys.append(band_keys(min_max_signature(s, permutations)))
                offsets.append(offsets[-1] + (len(keys[-1]) if len(s) else 0))
            flat = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                ["doc_id", "n_shingles", "digest", "bands"])
    return run


def linked_forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the first member of its group of linked sets.

    Two sets are linked when 100 times the size of their intersection is at
    least ``percent`` times the size of their union.  A set is compared with
    all others at once through an index from shingle to sets.  Only sets
    outside the largest group found so far need that comparison: any link
    between two groups is seen from its end in the smaller one.
    """
    g = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(g), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    members = owner[shared][np.argsort(token[shared], kind="stable")]
    count = np.where(count > 1, count, 0)
    ends = np.cumsum(count)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(g)
    compared = np.zeros(g, dtype=bool)
    while True:
        largest = np.bincount(group, minlength=g).argmax()
        left = np.flatnonzero(~compared & (group != largest))
        if not len(left):
            return group
        x = left[0]
        compared[x] = True
        t = token[bounds[x]:bounds[x + 1]]
        t = t[count[t] > 0]
        if not len(t):
            continue
        lengths = count[t]
        at = np.repeat(ends[t] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        common = np.bincount(members[at], minlength=g)
        linked = 100 * common >= percent * (sizes[x] + sizes - common)
        linked[x] = True
        joined = np.unique(group[linked])
        group[np.isin(group, joined)] = joined[0]


def _confirm(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        texts = table.column("text").combine_chunks()
        chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
        sets = [shingle_set(d, size) for c in chunks for d in hashing.byte_views(c)]
        first = ids[linked_forest(sets, percent)]
        keep = first != ids
        return pa.table({"a": pa.array(first[keep], pa.int64()),
                         "b": pa.array(ids[keep], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 4, percent: int = 80,
                    block_shingles: int = 2_000_000) -> DataFrame:
    """Groups documents that are linked by chains of near-duplicate pairs.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id of the group) and ``kept`` (whether the document is that one), a
    row per input row.  Texts that are null or without words have no shingles
    and stay alone.  Rows that repeat a doc_id are one document for the
    grouping.  Rows without a doc_id have no identity and are left out.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    permutations = _permutations(BAND_ROWS * BANDS_PER_SIDE)
    source = docs.where(F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    described = source.mapInArrow(
        _describe(shingle_words, permutations),
        "doc_id long, n_shingles long, digest binary, bands array<long>").checkpoint()

    alike = described.where("n_shingles > 0").groupBy("n_shingles", "digest") \
        .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")) \
        .checkpoint()
    banded = alike.select("first_id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("first_id").alias("a"), F.max("first_id").alias("z")) \
        .where("a < z").select("band", "a")
    candidates = banded.join(crowded, "band").where("first_id <> a") \
        .select("a", F.col("first_id").alias("b")).distinct()
    clusters = connected_components(candidates).checkpoint()

    sizes = described.groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("size"))
    members = clusters.join(sizes, "node")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("size") / F.lit(block_shingles)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "component").withColumn("own", own) \
        .select(F.col("node").alias("doc_id"), "component", "own",
                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select("doc_id", "component", F.least("own", "other").alias("i"),
                F.greatest("own", "other").alias("j"))
    texts = source.where("text is not null").join(placed, "doc_id")
    links = texts.groupBy("component", "i", "j") \
        .applyInArrow(_confirm(shingle_words, percent), "a long, b long")

    copies = described.where("n_shingles > 0").join(
        alike.select("n_shingles", "digest", "first_id"), ["n_shingles", "digest"]) \
        .select("doc_id", "first_id")
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    named = copies.join(groups, "first_id", "left") \
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("component_id"))
    return described.select("doc_id", "n_shingles").join(named, "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The rows of ``docs``, unchanged, that are the first of their group of near duplicates.

    Rows that repeat a doc_id stay or go together; rows without one stay.
    """
    gone = near_duplicates(docs, shingle_words).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
