"""Packs tokenized documents into training sequences of a fixed length.

Only lengths matter for packing, and there are at most as many lengths as a
sequence has tokens.  So Spark counts the pieces of each length, the plan is
made once on those counts, and Spark then deals the pieces out by their rank
within their length.  The plan's size depends on the sequence length alone,
not on the number of documents.

Pieces above a third of a sequence fit at most twice; they are matched in
pairs, the longest first, each with the longest partner that fits.  Smaller
pieces then go, longest first, into the smallest gap that takes them.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopanel.llm.pretokens import WORD_PATTERN, ChunkedEncoder, byte_characters
from geopanel.session import checkpoint_dir, ship_package

SEQUENCE_TOKENS = 1024
END_OF_TEXT_ID = 2


def _encoder(source: str) -> ChunkedEncoder:
    """An encoder for a byte-level BPE file of the ``tokenizers`` library, given as its text.

    In such a file the ids of merged tokens are in merge order, which is what
    the rank-based encoder needs.
    """
    spec = json.loads(source)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = byte_characters()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    ordinary = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary
    return ChunkedEncoder(lambda chunk: np.array(ordinary(chunk), dtype="<u4").tobytes(), special)


_encoders: dict[int, ChunkedEncoder] = {}


def _encoder_of(source: str) -> ChunkedEncoder:
    key = hash(source)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = _encoder(source)
    return _encoders[key]


def _cut(source, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_of(source.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(b"".join([*encoder.encode(text.as_py() or ""), end]))
                total = len(ids) // 4
                stop = total % capacity or capacity
                start = piece = 0
                while start < total:
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(ids[4 * start:4 * stop]))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


class Plan:
    """Where the pieces of each length go.

    ``slots`` has rows (length, first rank, first sequence, offset): the piece
    with a rank from the first on, up to the next slot's, goes to the sequence
    as far from the first sequence, at that offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.rank = dict.fromkeys(counts, 0)
        self.slots: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        # Runs of sequences (first, how many) by the room they have left.
        self.gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self._match_large()
        self._fill_small()

    def _place(self, length: int, first: int, many: int, used: int) -> None:
        """Puts one piece of ``length`` into each of ``many`` sequences."""
        self.slots.append((length, self.rank[length], first, used))
        self.rank[length] += many
        self.left[length] -= many

    def _open(self, many: int) -> int:
        first, self.sequences = self.sequences, self.sequences + many
        return first

    def _match_large(self) -> None:
        large = sorted((n for n in self.left if 3 * n > self.capacity), reverse=True)
        for a in large:
            while self.left[a]:
                room = self.capacity - a
                b = next((b for b in large if b <= min(a, room)
                          and self.left[b] > (1 if a == b else 0)), None)
                if b is None:
                    many = self.left[a]
                    first = self._open(many)
                    self._place(a, first, many, 0)
                else:
                    many = self.left[a] // 2 if a == b else min(self.left[a], self.left[b])
                    first = self._open(many)
                    self._place(a, first, many, 0)
                    self._place(b, first, many, a)
                    room -= b
                self.gaps[room].append((first, many))

    def _fill_small(self) -> None:
        for n in sorted((n for n in self.left if 3 * n <= self.capacity), reverse=True):
            gap = n
            while self.left[n]:
                while gap < self.capacity and not self.gaps[gap]:
                    gap += 1
                if self.gaps[gap]:
                    first, many = self.gaps[gap].pop()
                else:
                    many = -(-self.left[n] // (gap // n))
                    first = self._open(many)
                each = min(gap // n, self.left[n])
                filled = min(many, self.left[n] // each)
                for k in range(each):
                    self._place(n, first, filled, self.capacity - gap + k * n)
                self.gaps[gap - each * n].append((first, filled))
                if many > filled:
                    self.gaps[gap].append((first + filled, many - filled))


def _deal(slots: np.ndarray):
    """Adds each piece's sequence and offset, found by its length and rank."""
    order = np.lexsort((slots[:, 1], slots[:, 0]))
    slots = slots[order]
    # One sortable number for (length, rank); ranks stay below 2**50.
    keys = (slots[:, 0] << 50) + slots[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 50) + rank, side="right") - 1
            sequence = slots[at, 2] + rank - slots[at, 1]
            columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True)
                       if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(slots[at, 3])],
                [n for n in batch.schema.names if n != "rank"] + ["sequence_id", "offset"])
    return run


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
         end_id: int = END_OF_TEXT_ID) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; a null text counts as
    empty.  Only documents longer than a sequence are cut, into full pieces
    after a first one that may be shorter.  Returns a row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there).  Every input
    row is a document of its own, also when a doc_id repeats or is null.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        source = spark.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    pieces = docs.select("doc_id", F.col("text").cast("string")) \
        .mapInArrow(_cut(source, capacity, end_id), columns).checkpoint()

    # Ranks within a length are counted in parts, so a common length is no hot key.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n"))
                 .collect()}
    if not by_length:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"),
                                   "offset": F.lit(0).cast("long")})
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = dealt.withColumn("in_part", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece"))) \
        .join(counts.select("length", "part", before.alias("before")), ["length", "part"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("before") + F.col("in_part") - 1).alias("rank"))
    slots = np.array(Plan(by_length, capacity).slots, dtype=np.int64)
    return ranked.mapInArrow(_deal(slots), f"{columns}, sequence_id long, offset long")
