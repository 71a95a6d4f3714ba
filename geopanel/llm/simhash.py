"""Near duplicates by SimHash fingerprints, compared bit by bit for many texts at once.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles of the text.  Texts whose fingerprints differ in at most two bits
are linked.

Bit-sliced comparison: fingerprints are stored as 64 bit planes, a machine word of
a plane holding one bit of 64 fingerprints.  Comparing one fingerprint with 64
others is then one exclusive-or per plane, and carry-save counters keep all 64
distances as vertical binary numbers.  A word is given up once every distance in
it is over two, mostly after a quarter of the planes.

Which fingerprints are compared: two that differ in at most two bits agree in at
least one of three parts of 21 bits.  So each is sent to three places, one for
each part, and met there by those with an equal part.

Skew: equal fingerprints count as one from the start, reduced by an aggregation
with map-side combining.  Where very many different ones share a part, they are
not compared at all: two fingerprints differ in at most two bits exactly if
changing at most one bit in each can make them equal, so grouping the 65 variants
of each gives the same links in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm import hashing
from geopanel.operators.lineage import connected_components
from geopanel.session import checkpoint_dir, ship_package

RADIUS = 2
PART_BITS = 21
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_HASHES_AT_ONCE = 1 << 16
_FINGERPRINTS_AT_ONCE = 2048
_WORDS_AT_ONCE = 1 << 15
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: bit by bit the majority over its shingles' hashes.

    A-Z are lower-cased.  A text with fewer words has its whole word sequence as
    its only shingle; without words the fingerprint is zero.
    """
    words = data.lower().split()
    size = min(shingle_words, len(words))
    if not size:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    n = len(words) - size + 1
    hashes = np.fromiter(map(_hash, shingles), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _HASHES_AT_ONCE):
        part = hashes[i:i + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [0 if data is None else fingerprint(data.tobytes(), size)
                     for data in hashing.byte_views(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                ["doc_id", "bits"])
    return run


class _Distances:
    """Vertical counters: digit k of 64 distances in each word of ``digits[k]``."""

    def __init__(self, given_up: np.ndarray, radius: int):
        self.over = given_up
        self.radius = radius
        self.digits = [np.zeros_like(given_up) for _ in range(radius.bit_length())]

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        """Adds two planes of differing bits: one carry-save step, then the carry."""
        low = self.digits[0]
        either = low ^ x
        carry = (low & x) | (either & y)
        self.digits[0] = either ^ y
        for k in range(1, len(self.digits)):
            self.digits[k], carry = self.digits[k] ^ carry, self.digits[k] & carry
        self.over |= carry

    def beyond(self) -> np.ndarray:
        """Which distances are over the radius."""
        more, equal = self.over.copy(), np.full_like(self.over, _ALL)
        for k in reversed(range(len(self.digits))):
            if self.radius >> k & 1:
                equal &= self.digits[k]
            else:
                more |= equal & self.digits[k]
                equal &= ~self.digits[k]
        return more

    def keep(self, live: np.ndarray) -> None:
        self.over = self.over[live]
        self.digits = [d[live] for d in self.digits]


def close_pairs(values: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (later, earlier) of all pairs that differ in at most ``radius`` bits, in parts.

    ``values`` are unsigned 64-bit numbers.  The highest bits are compared last,
    as they are mostly equal where the values are sorted.
    """
    n = len(values)
    blocks = -(-n // 64)
    bits = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    padded = np.zeros((64, blocks * 64), dtype=np.uint8)
    padded[:, :n] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    asked = np.where(bits, _ALL, np.uint64(0))
    start = 0
    while start < n:
        # Row i meets the blocks that hold earlier values: i // 64 + 1 of them.
        stop = min(n, start + max(1, _WORDS_AT_ONCE // (start // 64 + 1)))
        own = np.arange(start, stop)
        widths = own // 64 + 1
        row = np.repeat(own, widths)
        block = np.arange(len(row)) - np.repeat(np.cumsum(widths) - widths, widths)
        last = block == row // 64
        given_up = np.where(last, _ALL << (row % 64).astype(np.uint64), np.uint64(0))
        distances = _Distances(given_up, radius)
        for b in range(0, 64, 2):
            distances.add(planes[b, block] ^ asked[b, row], planes[b + 1, block] ^ asked[b + 1, row])
            if b % 8 == 6:
                live = distances.beyond() != _ALL
                if not live.all():
                    row, block = row[live], block[live]
                    distances.keep(live)
                    if not len(row):
                        break
        if len(row):
            near = np.unpackbits((~distances.beyond()).view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little")
            k, lane = np.nonzero(near)
            yield row[k], block[k] * 64 + lane
        start = stop


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of linked positions; each group is named by its first member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        onto = np.arange(len(group))
        np.minimum.at(onto, np.maximum(x, y), np.minimum(x, y))
        while (onto[onto] != onto).any():
            onto = onto[onto]
        group = onto[group]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each part's group of fingerprints, at most one per fingerprint.

    Rows arrive sorted, so those with an equal part are neighbours.  Small groups
    are compared together, which costs little and can only find true links.
    """
    def links(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        group = np.arange(len(ids))
        for later, earlier in close_pairs(values):
            group = _join_groups(group, later, earlier)
        joined = np.flatnonzero(group != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[group[joined]]), pa.array(ids[joined])],
                                          ["a", "b"])

    ids, values = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        ids = np.concatenate([ids, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
        ends = np.flatnonzero(np.diff(values >> np.uint64(64 - PART_BITS))) + 1
        while len(ids) > _FINGERPRINTS_AT_ONCE and len(ends):
            fit = ends[ends <= _FINGERPRINTS_AT_ONCE]
            cut = fit[-1] if len(fit) else ends[0]
            yield links(ids[:cut], values[:cut])
            ids, values, ends = ids[cut:], values[cut:], ends[ends > cut] - cut
    if len(ids):
        yield links(ids, values)


def _variant_links(crowded: DataFrame) -> DataFrame:
    """Links between fingerprints that one changed bit in each can make equal."""
    changes = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -1 << 63).cast("long")
                                               for b in range(64)])
    variants = crowded.select("first_id", F.explode(F.transform(
        changes, lambda c: F.col("bits").bitwiseXOR(c))).alias("variant"))
    firsts = variants.groupBy("variant").agg(F.min("first_id").alias("a"),
                                             F.max("first_id").alias("z")).where("a < z")
    return variants.join(firsts.select("variant", "a"), "variant").where("first_id <> a") \
        .select("a", F.col("first_id").alias("b"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, most_compared: int = 4096) -> DataFrame:
    """Groups documents linked by chains of fingerprints that differ in at most two bits.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id of the group, a row per input row.
    Null texts and texts without words have the fingerprint zero and are linked
    like any other.  Rows without a doc_id have no identity and are left out;
    rows that repeat one are each grouped by their own text.

    Up to ``most_compared`` different fingerprints with an equal part are compared
    with each other; beyond that, links are found through their variants.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    described = docs.where(F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long").checkpoint()
    alike = described.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()

    def turned(by: int) -> F.Column:
        return F.shiftleft("bits", by).bitwiseOR(F.shiftrightunsigned("bits", 64 - by)) if by \
            else F.col("bits")

    parts = alike.select("first_id", "bits", F.posexplode(F.array(
        *[turned(PART_BITS * k) for k in range(RADIUS + 1)])).alias("part", "value")) \
        .withColumn("key", F.shiftrightunsigned("value", 64 - PART_BITS))
    crowds = parts.groupBy("part", "key").count().where(F.col("count") > most_compared) \
        .select("part", "key").checkpoint()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = parts.join(crowds, ["part", "key"], "left_anti") \
        .repartition(partitions, "part", "key").sortWithinPartitions("part", "key") \
        .select("first_id", "value").mapInArrow(_forest, "a long, b long")
    crowded = parts.join(crowds, ["part", "key"], "left_semi").select("first_id", "bits").distinct()
    groups = connected_components(compared.unionByName(_variant_links(crowded)))

    named = alike.join(groups.select(F.col("node").alias("first_id"), "component"), "first_id", "left") \
        .select("bits", F.coalesce("component", "first_id").alias("component_id"))
    return described.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
