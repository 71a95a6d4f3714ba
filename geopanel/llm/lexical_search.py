"""Ranked lexical search with hashed max-sketches.

The impact of a term in a document grows with its occurrences and shrinks with the
document's length.  A sketch folds all impacts of a document into a fixed number of
slots: a term goes to the slot of its hash, and each slot keeps the greatest impact
that fell into it.  For a query, the slots of its terms, times the terms' weights,
add up to a score that the document cannot exceed.

Documents are taken in blocks.  Their sketches lie side by side, so one lookup per
query term serves the whole block.  Then each query scores documents exactly, from
the highest bound down, until the next bound is below its last score.  What a task
returns is its best documents for each query, and the best of those are the result.

All scores are whole numbers, so they do not depend on the order of summing.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.llm import hashing
from geopanel.session import checkpoint_dir, ship_package

SLOTS = 4096
_DOCUMENTS_AT_ONCE = 1024
_TERMS_AT_ONCE = 2_000_000
_QUERY_BYTES_AT_ONCE = 4_000_000
# Groups in which the best documents of all tasks are ranked before the last ranking.
_RANKING_GROUPS = 64

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Corpus:
    """Documents with at least one term, all terms with repeats, and documents per query term."""

    documents: int
    terms: int
    frequency: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        """Rarer terms weigh more."""
        ratio = (2 * self.documents + 2) / (2 * self.frequency.get(term, 0) + 1)
        return math.floor(1000 * math.log(ratio))

    def length_share(self, n: int) -> int:
        """Length of a document of ``n`` terms against the mean, a quarter of it fixed, in percent."""
        return 25 + 75 * n * self.documents // self.terms


def impact(tf, length_share):
    """What ``tf`` occurrences add for each unit of the term's weight; below a million."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length_share)


def _count(shared):
    """Per task: documents with each query term, and under no term documents and terms in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, found, documents, total = shared.value, Counter(), 0, 0
        for batch in batches:
            for data in hashing.byte_views(batch.column(0)):
                own = terms(data.tobytes()) if data is not None else []
                documents += bool(own)
                total += len(own)
                found.update(wanted.intersection(own))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *found], pa.binary()), pa.array([documents, *found.values()], pa.int64()),
             pa.array([total] + [0] * len(found), pa.int64())], ["term", "documents", "terms"])
    return run


def corpus_statistics(docs: DataFrame, query_terms: frozenset[bytes]) -> Corpus:
    """Counts over all documents, with frequencies of the query terms only."""
    shared = docs.sparkSession.sparkContext.broadcast(query_terms)
    rows = docs.select(F.col("text").cast("string")) \
        .mapInArrow(_count(shared), "term binary, documents long, terms long") \
        .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    frequency = {None if r.term is None else bytes(r.term): r.documents for r in rows}
    return Corpus(frequency.pop(None, 0), max(1, sum(r.terms for r in rows)), frequency)


class _Query:
    """One query and the best documents found for it so far."""

    def __init__(self, item_id, words: list[bytes], corpus: Corpus, k: int):
        self.item_id, self.k = item_id, k
        self.weights = {t: n * corpus.weight(t) for t, n in Counter(words).items()}
        self.slots = np.array([crc32(t) % SLOTS for t in self.weights], dtype=np.int64)
        self.slot_weights = np.array(list(self.weights.values()), dtype=np.float64)
        self.best: list[tuple[int, int]] = []

    def search(self, sketches: np.ndarray, ids: list[int], counts: list[Counter],
               shares: list[int]) -> int:
        """Scores documents of a block in order of their bounds; returns how many."""
        # Whole numbers below 2**53 add up exactly in doubles.
        bounds = self.slot_weights @ sketches[self.slots]
        floor = self.best[0][0] if len(self.best) == self.k else 1
        hopeful = np.flatnonzero(bounds >= floor)
        scored = 0
        for d in hopeful[np.argsort(-bounds[hopeful], kind="stable")].tolist():
            if len(self.best) == self.k and bounds[d] < self.best[0][0]:
                break
            scored += 1
            own = counts[d]
            score = sum(w * impact(own[t], shares[d]) for t, w in self.weights.items() if t in own)
            if score <= 0:
                continue
            # Of equal scores the smaller doc_id is the better one.
            if len(self.best) < self.k:
                heapq.heappush(self.best, (score, -ids[d]))
            else:
                heapq.heappushpop(self.best, (score, -ids[d]))
        return scored


def sketch_block(counts: list[Counter], shares: list[int]) -> np.ndarray:
    """Max-sketches of a block: a row per slot, a column per document."""
    sizes = [len(c) for c in counts]
    total, column = sum(sizes), np.repeat(np.arange(len(counts)), sizes)
    slot = np.fromiter((crc32(t) for c in counts for t in c), np.int64, total) % SLOTS
    tf = np.fromiter((n for c in counts for n in c.values()), np.int64, total)
    sketches = np.zeros((SLOTS, len(counts)))
    np.maximum.at(sketches.reshape(-1), slot * len(counts) + column,
                  impact(tf, np.repeat(np.array(shares, dtype=np.int64), sizes)).astype(np.float64))
    return sketches


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, corpus = shared.value
        queries = [_Query(item_id, words, corpus, k) for item_id, words in items if words]
        ids, counts, shares, held = [], [], [], 0

        def settle() -> None:
            sketches = sketch_block(counts, shares)
            for query in queries:
                query.search(sketches, ids, counts, shares)

        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), hashing.byte_views(batch.column(1)),
                                    strict=True):
                own = terms(data.tobytes()) if data is not None else []
                if not own:
                    continue
                ids.append(doc_id)
                counts.append(Counter(own))
                shares.append(corpus.length_share(len(own)))
                held += len(counts[-1])
                if len(ids) == _DOCUMENTS_AT_ONCE or held > _TERMS_AT_ONCE:
                    settle()
                    ids, counts, shares, held = [], [], [], 0
        if ids:
            settle()
        rows = [(q.item_id, -minus_id, score) for q in queries for score, minus_id in q.best]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
            ["item_id", "doc_id", "score"])
    return run


def _ranked(rows: DataFrame, keys: list, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries in blocks of bounded size, each small enough to send to every task."""
    rows = items.where(F.col("item_id").isNotNull()) \
        .groupBy(F.col("item_id").cast("long")).agg(F.min(F.col("text").cast("string")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    blocks = -(-size // _QUERY_BYTES_AT_ONCE)
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield [(r.item_id, terms((r.text or "").encode())) for r in own]


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every item, as ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``items`` has ``item_id`` (whole numbers), both
    have ``text``; other columns are ignored.  Only scores above 0 count, so an
    item can have fewer than ``k`` rows, and none if its text is null or has no
    term.  Equal scores rank by ascending ``doc_id``.  Every row of ``docs`` is a
    document of its own; rows without a ``doc_id`` are left out.  An ``item_id``
    that repeats is searched once, with the first of its texts in text order.

    The documents are read twice for every 4 MB of item texts: for the statistics,
    then for the search.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.where(F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(items):
        corpus = corpus_statistics(docs, frozenset(t for _, words in block for t in words))
        shared = spark.sparkContext.broadcast((block, corpus))
        found = found.unionByName(docs.mapInArrow(_search(shared, k),
                                                  "item_id long, doc_id long, score long"))
    group = F.pmod(F.xxhash64("doc_id"), F.lit(_RANKING_GROUPS))
    return _ranked(_ranked(found, ["item_id", group], k), ["item_id"], k) \
        .select("item_id", F.col("rank").cast("int"), "doc_id", "score")
