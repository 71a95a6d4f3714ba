"""Removes passages that repeat earlier text, word for word.

A repeat of ``passage`` words or more, wherever it starts, contains a whole
block of half that length from any cutting of the earlier text into adjoining
blocks.  So the blocks of every document, which don't overlap, are the anchors:
each run of as many words in any document is looked up among them.  Around the
hits, the match is extended by comparing whole passages: of each passage that
occurs more than once, the first occurrence stays.  Overlapping passages add up
to maximal exact repeats.

Hashes travel in packed arrays, one per batch of documents and hash bucket, so
a look-up costs a few bytes.  A passage that very many documents share adds
one entry per document to its bucket; no step forms pairs of documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geopanel.llm import hashing
from geopanel.session import checkpoint_dir, ship_package

PASSAGE_WORDS = 20
_BATCH_ITEMS = 1 << 20
# Each bucket is compared in memory, so there are more of them than partitions.  Passages
# are far fewer than anchors, and every bucket of theirs repeats its list of documents.
_ANCHOR_BUCKETS = 1024
_PASSAGE_BUCKETS = 256
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<i8")])
_PACKED = ("bucket int, batch long, documents binary, high binary, low binary, hashes binary")
_PACKED_NAMES = ["bucket", "batch", "documents", "high", "low", "hashes"]


def _words(data: np.ndarray) -> np.ndarray:
    return hashing.word_hashes(data, *hashing.word_bounds(data))


def _split_positions(at: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending positions as two bytes each and a count per run of 65,536."""
    return (np.bincount(at >> 16).astype("<u4").tobytes(), (at & 0xFFFF).astype("<u2").tobytes())


def _join_positions(high: bytes, low: bytes) -> np.ndarray:
    counts = np.frombuffer(high, "<u4")
    return (np.repeat(np.arange(len(counts), dtype=np.int64), counts) << 16) \
        + np.frombuffer(low, "<u2")


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


_PACKED_TYPES = [pa.int32(), pa.int64(), *[pa.binary()] * 4]


class _Spreader:
    """Collects hashed items of documents and deals them out by hash bucket."""

    def __init__(self, buckets: int, exact: bool):
        self.buckets, self.exact = buckets, exact
        self.number = TaskContext.get().partitionId() << 32
        self.clear()

    def clear(self) -> None:
        self.documents: list[tuple[int, int, int]] = []
        self.positions: list[np.ndarray] = []
        self.hashes: list[np.ndarray] = []
        self.end = self.items = 0

    def add(self, doc_id: int, text_key: int, length: int, at: np.ndarray,
            hashes: np.ndarray) -> None:
        """Adds a document of ``length`` places with items at some of them."""
        self.documents.append((doc_id, text_key, self.end))
        self.positions.append(at + self.end)
        self.hashes.append(hashes)
        self.end += length
        self.items += len(hashes)

    def packed(self) -> pa.RecordBatch:
        """A row per bucket, and one that lists the batch's documents."""
        documents = np.array(self.documents, dtype=_DOCUMENT)
        at, h = np.concatenate(self.positions), np.concatenate(self.hashes)
        # The upper half of a hash chooses its bucket, so the lower half still tells it apart.
        bucket = ((h >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        # Batches of different tasks differ only in the upper half of their number.
        home = ((self.number >> 32) + self.number) % self.buckets
        rows = [(home, self.number, documents.tobytes(), None, None, None)]
        for b in np.flatnonzero(edges[1:] > edges[:-1]):
            own = order[edges[b]:edges[b + 1]]
            high, low = _split_positions(at[own])
            present = None
            if self.exact:
                owner = np.searchsorted(documents["start"], at[own], side="right") - 1
                present = documents[np.unique(owner)].tobytes()
            values = h[own].astype("<u8" if self.exact else "<u4").tobytes()
            rows.append((int(b), self.number, present, high, low, values))
        self.number += 1
        self.clear()
        return _table(rows, _PACKED_NAMES, _PACKED_TYPES)


def _spread(buckets: int, exact: bool, items: Callable):
    """Packs ``items(row values...)``: a document's length in places, item places and hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spreader = _Spreader(buckets, exact)
        for batch in batches:
            ids, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            more = [c.to_pylist() for c in batch.columns[3:]]
            for doc_id, key, data, *rest in zip(ids, keys, hashing.byte_views(batch.column(2)),
                                                *more, strict=True):
                length, at, hashes = items(data, *rest)
                if len(at):
                    spreader.add(doc_id, key, length, at, hashes)
                    if spreader.items >= _BATCH_ITEMS:
                        yield spreader.packed()
        if spreader.items:
            yield spreader.packed()
    return run


def _anchors(size: int, passage: int):
    """Every run of ``size`` words; the lowest bit of its hash marks the adjoining blocks."""
    def items(data: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        words = _words(data)
        if len(words) < passage:
            return 0, np.empty(0, np.int64), words
        h = hashing.window_hashes(words, size) & ~np.uint64(1)
        h[::size] |= np.uint64(1)
        return len(h), np.arange(len(h)), h
    return items


def _passages(size: int, passage: int):
    """The passages that contain a run of words with a hit."""
    def items(data: np.ndarray, hits: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        h = hashing.window_hashes(_words(data), passage)
        marked = np.zeros(len(h) + passage - size + 1, dtype=np.int64)
        marked[np.frombuffer(hits, "<u4")] = 1
        before = np.concatenate([[0], np.cumsum(marked)])
        at = np.flatnonzero(before[passage - size + 1:][:len(h)] > before[:len(h)])
        return len(h), at, h[at]
    return items


def _anchored(blobs: list[dict]) -> np.ndarray:
    """Items whose hash an anchor block has, and at least one other item."""
    h = np.concatenate([np.frombuffer(b["hashes"], "<u4") for b in blobs])
    value = h >> np.uint32(1)
    order = np.argsort(value, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(value[order]) != 0]))
    sizes = np.diff(np.append(starts, len(h)))
    found = (np.bitwise_or.reduceat(h[order] & np.uint32(1), starts) > 0) & (sizes > 1)
    out = np.zeros(len(h), dtype=bool)
    out[order[np.repeat(found, sizes)]] = True
    return out


def _repeated(blobs: list[dict]) -> np.ndarray:
    """Items whose hash also occurs earlier: in a smaller document, or before in the same one."""
    hashes, owners, places = [], [], []
    for b in blobs:
        at = _join_positions(b["high"], b["low"])
        documents = np.frombuffer(b["documents"], _DOCUMENT)
        owner = np.searchsorted(documents["start"], at, side="right") - 1
        hashes.append(np.frombuffer(b["hashes"], "<u8"))
        owners.append(documents[owner])
        places.append(at - documents["start"][owner])
    h, owner, place = np.concatenate(hashes), np.concatenate(owners), np.concatenate(places)
    order = np.lexsort((place, owner["text_key"], owner["doc_id"], h))
    same = h[order][1:] == h[order][:-1]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(h)), 0))
    first = order[first]
    later = (owner["doc_id"][order] != owner["doc_id"][first]) \
        | (owner["text_key"][order] != owner["text_key"][first]) | (place[order] != place[first])
    out = np.zeros(len(h), dtype=bool)
    out[order[later]] = True
    return out


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Rows of equal ``key`` together; rows arrive sorted by it."""
    group: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if group and group[0][key] != row[key]:
                yield group
                group = []
            group.append(row)
    if group:
        yield group


def _decide(choose: Callable[[list[dict]], np.ndarray]):
    """Per bucket, the positions of the items that ``choose`` picks; document lists pass through."""
    names = ["batch", "documents", "high", "low"]
    types = [pa.int64(), *[pa.binary()] * 3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "bucket"):
            blobs = [b for b in group if b["hashes"] is not None]
            rows = [(b["batch"], b["documents"], None, None) for b in group if b["hashes"] is None]
            if blobs:
                chosen, start = choose(blobs), 0
                for b in blobs:
                    at = _join_positions(b["high"], b["low"])
                    at = at[chosen[start:start + len(at)]]
                    start += len(b["low"]) // 2
                    if len(at):
                        rows.append((b["batch"], None, *_split_positions(at)))
            yield _table(rows, names, types)
    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen positions of each document, counted from its own start."""
    for group in _groups(batches, "batch"):
        listed = next(np.frombuffer(r["documents"], _DOCUMENT) for r in group if r["documents"])
        found = [_join_positions(r["high"], r["low"]) for r in group if r["low"]]
        if not found:
            continue
        at = np.sort(np.concatenate(found))
        edges = np.append(np.searchsorted(at, listed["start"]), len(at))
        rows = [(int(d["doc_id"]), int(d["text_key"]),
                 (at[a:b] - d["start"]).astype("<u4").tobytes())
                for d, a, b in zip(listed, edges[:-1], edges[1:], strict=True) if b > a]
        yield _table(rows, ["doc_id", "text_key", "places"],
                     [pa.int64(), pa.int64(), pa.binary()])


def _marked(rows: DataFrame, items: Callable, exact: bool, choose: Callable) -> DataFrame:
    """Places of each document's items that ``choose`` picks by comparing all equal hashes."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = n * math.ceil((_PASSAGE_BUCKETS if exact else _ANCHOR_BUCKETS) / n)
    return rows.mapInArrow(_spread(buckets, exact, items), _PACKED) \
        .repartitionById(n, "bucket").sortWithinPartitions("bucket") \
        .mapInArrow(_decide(choose), "batch long, documents binary, high binary, low binary") \
        .repartition(n, "batch").sortWithinPartitions("batch") \
        .mapInArrow(_by_document, "doc_id long, text_key long, places binary")


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Where each document repeats earlier text.

    ``docs`` has ``doc_id`` and ``text``.  Returns each row as ``document``, a
    struct of all its columns, and ``places``: the word positions, as packed unsigned 32-bit numbers, at which
    a passage of ``passage`` words starts that also starts earlier (in a
    smaller doc_id, or before in the same document); null where there is none.
    Rows that repeat a doc_id are ordered by their text's hash, and rows that
    also repeat the text count as one document.  Rows without a doc_id come
    before no other and are never repeats.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    size = passage // 2
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64("text").alias("text_key"))
    texts = keyed.select("doc_id", "text_key", F.col("document.text").cast("string").alias("text")) \
        .where("doc_id is not null and text is not null")
    hits = _marked(texts, _anchors(size, passage), False, _anchored).checkpoint()
    near = texts.join(hits, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "places")
    repeats = _marked(near, _passages(size, passage), True, _repeated) \
        .groupBy("doc_id", "text_key").agg(F.first("places").alias("places"))
    return keyed.join(repeats, ["doc_id", "text_key"], "left").select("document", "places")


def repeated_words(places: bytes | None, n_words: int, passage: int) -> np.ndarray:
    """Which words lie in a repeated passage."""
    steps = np.zeros(n_words + 1, dtype=np.int64)
    if places:
        at = np.frombuffer(places, "<u4")
        steps[at] += 1
        steps[at + passage] -= 1
    return np.cumsum(steps[:-1]) > 0


def _digests(passage: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, places in zip(batch.column(0).to_pylist(),
                                            hashing.byte_views(batch.column(1)),
                                            batch.column(2).to_pylist(), strict=True):
                words = data.tobytes().split() if data is not None else []
                gone = repeated_words(places, len(words), passage)
                kept = compress(words, ~gone) if places else words
                rows.append((doc_id, len(words), int(gone.sum()),
                             hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield _table(rows, ["doc_id", "n_words", "n_removed", "kept_sha256"],
                         [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string()])
    return run


def kept_word_digests(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """What is left of every document once repeated passages are removed.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the
    kept words joined by one space), a row per input row.  Null texts have no
    words.
    """
    marked = repeated_passages(docs.select("doc_id", F.col("text").cast("string")), passage) \
        .select("document.*", "places")
    key = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(_digests(passage), f"doc_id {key}, n_words long, n_removed long, "
                             "kept_sha256 string")


def _shortened(passage: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for data, places in zip(hashing.byte_views(batch.column(0)),
                                    batch.column(1).to_pylist(), strict=True):
                if data is None or not places:
                    texts.append(None if data is None else data.tobytes())
                    continue
                starts, ends = hashing.word_bounds(data)
                gone = np.flatnonzero(np.diff(np.concatenate(
                    [[False], repeated_words(places, len(starts), passage), [False]])))
                # Each removed run goes with the white space after it.
                bounds = np.append(starts, len(data))
                edges = np.concatenate([[0], bounds[gone], [len(data)]]).reshape(-1, 2)
                texts.append(b"".join(data[a:b].tobytes() for a, b in edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()), batch.column(2)], ["text", "rest"])
    return run


def without_repeats(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns stay as they are.

    Text that repeats nothing keeps its white space.  A document of which
    nothing is left stays, with an empty text.
    """
    rest = StructType([f for f in docs.schema if f.name != "text"])
    parts = repeated_passages(docs, passage).select(
        F.col("document.text").cast("string").alias("text"), "places",
        F.struct(*[F.col("document").getField(c).alias(c) for c in rest.names]).alias("rest"))
    schema = StructType([StructField("text", StringType()), StructField("rest", rest)])
    return parts.mapInArrow(_shortened(passage), schema).select(*[
        F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns])
