"""Document fingerprints by winnowing, and how alike neighbouring documents are.

Every run of ``gram`` bytes gets a rolling hash.  From each window of
``window`` consecutive hashes the smallest is chosen, the rightmost one among
equals, and kept with its position.  So two texts that share any passage of at
least ``gram + window - 1`` bytes share a chosen hash, and shorter matches than
``gram`` bytes are never reported.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm import hashing
from geopanel.session import checkpoint_dir, ship_package

# A shared passage of 11 bytes is always found, so half of a text of 22 bytes is.
GRAM_BYTES = 8
WINDOW = 4
_ROWS_CHARS = 1 << 24
_SEGMENT = 1 << 19
_POSITION_BITS = np.uint64(20)


def winnow(data: np.ndarray, gram: int = GRAM_BYTES,
           window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes (44 bits) and their byte positions, in order.

    A text shorter than one window still gives its smallest hash, and a text
    shorter than one gram the hash of the whole text; an empty text gives none.
    Long texts are worked through in overlapping segments, so that every
    window is seen whole.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    gram = min(gram, n)
    window = min(window, n - gram + 1)
    hashes, positions = [], []
    last = -1
    for start in range(0, n - gram - window + 2, _SEGMENT):
        part = data[start:start + _SEGMENT + gram + window - 2]
        sums = hashing.prefix_sums(part)
        at = np.arange(len(part) - gram + 1)
        h = hashing.range_hashes(sums, at, at + gram) >> _POSITION_BITS
        # The smallest key is the smallest hash at its rightmost position.
        key = (h << _POSITION_BITS) | (np.uint64((1 << 20) - 1) - at.astype(np.uint64))
        best, width = key, 1
        while width < window:
            step = min(width, window - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        chosen = best[np.concatenate([[True], best[1:] != best[:-1]])]
        where = (np.uint64((1 << 20) - 1) - (chosen & np.uint64((1 << 20) - 1))).astype(np.int64)
        new = where + start > last
        if new.any():
            last = int(where[new][-1]) + start
            hashes.append(chosen[new] >> _POSITION_BITS)
            positions.append(where[new] + start)
    return np.concatenate(hashes), np.concatenate(positions)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of two fingerprints that both have; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: 8 characters for each chosen hash, in order of position.

    They are base64 for the 44 bits of the hash and 4 bits that say how many bytes
    its position is after the one before, which a window bounds.
    """
    steps = np.diff(positions, prepend=-1)
    if len(steps) and steps.max() > 15:
        raise ValueError("fingerprints with windows of over 15 hashes have no text form")
    entries = (hashes << np.uint64(4)) | steps.astype(np.uint64)
    return base64.b64encode(entries.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes and their positions that :func:`as_text` wrote."""
    data = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    entries = np.pad(data, ((0, 0), (2, 0))).view(">u8").reshape(-1).astype(np.uint64)
    return entries >> np.uint64(4), np.cumsum((entries & np.uint64(15)).astype(np.int64)) - 1


def _fingerprint_rows(gram: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, positions = [], []
            for data in hashing.byte_views(batch.column(1)):
                h, p = winnow(data if data is not None else np.empty(0, np.uint8), gram, window)
                hashes.append(h.astype(np.int64))
                positions.append(p)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hashes, pa.list_(pa.int64())),
                 pa.array(positions, pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])
    return run


def fingerprints(docs: DataFrame, gram: int = GRAM_BYTES, window: int = WINDOW) -> DataFrame:
    """``doc_id``, chosen ``hashes`` and their byte ``positions``; none for null or empty text."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _fingerprint_rows(gram, window),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "hashes array<long>, positions array<long>")


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half replaced by the first as many characters of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def _compare(gram: int, window: int):
    def described(doc_id: int, text: str) -> tuple[int, str, np.ndarray, np.ndarray]:
        return doc_id, text, *winnow(np.frombuffer(text.encode(), np.uint8), gram, window)

    def row(this, following) -> dict:
        doc_id, text, own, places = this
        edited = half_replaced(text, following[1])
        data = edited.encode()
        changed, changed_places = winnow(np.frombuffer(data, np.uint8), gram, window)
        return {"doc_id": doc_id, "n_chars": len(text),
                "edited_sha256": hashlib.sha256(data).hexdigest(),
                "fingerprint": as_text(own, places),
                "edited_fingerprint": as_text(changed, changed_places),
                "near_edited": likeness(own, changed), "near_next": likeness(own, following[2])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, before_block = None, None
        for batch in batches:
            rows, chars = [], 0
            for block, doc_id, text, guest in zip(*batch.columns, strict=True):
                this = described(doc_id.as_py(), text.as_py() or "")
                if before is not None and before_block == block.as_py():
                    rows.append(row(before, this))
                    chars += len(rows[-1]["fingerprint"]) + len(rows[-1]["edited_fingerprint"])
                    # Fingerprints are longer than their texts; few are held at once.
                    if chars >= _ROWS_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema=_COMPARED)
                        rows, chars = [], 0
                before = None if guest.as_py() else this
                before_block = block.as_py()
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_COMPARED)
    return run


_COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def neighbour_comparison(docs: DataFrame, gram: int = GRAM_BYTES,
                         window: int = WINDOW) -> DataFrame:
    """Compares each document with an edited copy of itself and with the next document.

    Documents are in descending order of ``doc_id``; the first follows the
    last.  The edited copy has its last half replaced by the start of the next
    document.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    a row per document.  Null texts count as empty.  Rows without a doc_id have
    no place in the order and are left out; rows that repeat a doc_id follow
    one another by text.  A lone document is its own neighbour.

    Documents move once, into blocks of neighbouring ids.  The only other
    thing a block needs is the first document of the next block, which is sent
    to both.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    source = docs.where(F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").cast("long").alias("doc_id"),
                F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = source.agg(F.percentile_approx(
        "doc_id", [k / n for k in range(1, n)] or [0.5], 100 * n).alias("b")).first()["b"] or []
    limits = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<long>")
    # Block 0 holds the highest ids.
    block = F.size(F.filter(limits, lambda b: b >= F.col("doc_id")))
    placed = source.withColumn("block", block)
    heads = {r["block"]: r["head"] for r in
             placed.groupBy("block").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads)
    previous = {heads[b]: order[k - 1] for k, b in enumerate(order)}
    own = placed.select("block", "doc_id", "text", F.lit(False).alias("guest"))
    if not previous:
        return own.mapInArrow(_compare(gram, window), _spark_columns())
    also = F.create_map(*[F.lit(x) for pair in previous.items() for x in pair])
    copies = F.when(F.col("doc_id").isin(list(previous)),
                    F.array(F.struct(F.col("block"), F.lit(False).alias("guest")),
                            F.struct(also[F.col("doc_id")].alias("block"),
                                     F.lit(True).alias("guest")))) \
        .otherwise(F.array(F.struct(F.col("block"), F.lit(False).alias("guest"))))
    sent = placed.select("doc_id", "text", F.explode(copies).alias("to")) \
        .select("to.block", "doc_id", "text", "to.guest")
    return sent.repartitionById(n, "block") \
        .sortWithinPartitions("block", "guest", F.desc("doc_id"), "text") \
        .mapInArrow(_compare(gram, window), _spark_columns())


def _spark_columns() -> str:
    return ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double")
