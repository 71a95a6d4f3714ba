"""Byte-level BPE as a streaming transducer, and its inverse.

Merging happens from a table of ranked pairs.  Which token comes first in a
text depends only on a bounded number of bytes after it.  :func:`lookahead`
derives that bound from the merge list; :class:`Transducer` holds back so many
bytes, emits every token that further input cannot change, and forgets it.
Memory is therefore constant, however long a word is.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.pretokens import ChunkedEncoder, byte_characters, words
from geopanel.session import ship_package

_NONE = 1 << 60


class MergeTable:
    """The vocabulary and ranked merges of a byte-level BPE file (``tokenizers`` JSON text)."""

    def __init__(self, source: str):
        spec = json.loads(source)
        to_byte = byte_characters()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()
                         if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for i, b in self.bytes_of.items():
            if len(b) == 1:
                self.byte_ids[b[0]] = i
        self.merges = []
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.append((vocabulary[left], vocabulary[right], vocabulary[left + right]))
        ranks: dict[int, dict[int, int]] = {}
        for r, (a, b, _) in enumerate(self.merges):
            ranks.setdefault(a, {})[b] = r
        # For each left-hand token, the lookup of its merge rank with a right-hand one.
        self.rank_after = [ranks.get(i, {}).get for i in range(max(self.bytes_of) + 1)]
        self.result = [t for _, _, t in self.merges]

    def merge(self, data: bytes) -> list[int]:
        """Ids of ``data``: the pair of lowest rank merges first, leftmost among equals."""
        ids = [self.byte_ids[b] for b in data]
        after = self.rank_after
        ranks = [after[a](b, _NONE) for a, b in pairwise(ids)]
        while ranks:
            best = min(ranks)
            if best == _NONE:
                break
            i = ranks.index(best)
            made = ids[i] = self.result[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = after[ids[i - 1]](made, _NONE)
            if i < len(ranks):
                ranks[i] = after[made](ids[i + 1], _NONE)
        return ids


def lookahead(table: MergeTable) -> int:
    """Bytes after a token that can still change it.

    A merge fails to happen only if its right-hand part is taken first by a
    merge of lower rank, which in turn can lose its own right-hand part to one
    of lower rank still.  The bound is the longest such chain, in bytes.  Going
    through the merges by rank, ``taken`` holds for each token the longest
    chain that starts by taking it from the left, and ``inner`` the same for
    the parts at its right end, at the time the token was made.
    """
    taken: dict[int, int] = {}
    inner: dict[int, int] = {}
    longest = 0
    for left, right, made in table.merges:
        after = max(taken.get(right, 0), inner.get(right, 0))
        chain = len(table.bytes_of[right]) + after
        inner[made] = max(inner.get(made, 0), after)
        taken[left] = max(taken.get(left, 0), chain)
        longest = max(longest, chain)
    return longest + max(map(len, table.bytes_of.values()))


class Transducer:
    """Encodes one word fed in pieces, emitting each token once it is final."""

    def __init__(self, table: MergeTable, ahead: int):
        self.table, self.ahead = table, ahead
        self.pending = b""

    def feed(self, data: bytes) -> Iterator[int]:
        """Takes more bytes of the word and yields the tokens that are now final."""
        window = 2 * self.ahead
        for i in range(0, len(data), self.ahead):
            self.pending += data[i:i + self.ahead]
            if len(self.pending) > window:
                done = 0
                for t in self.table.merge(self.pending):
                    size = len(self.table.bytes_of[t])
                    if done + size + self.ahead > len(self.pending):
                        break
                    done += size
                    yield t
                self.pending = self.pending[done:]

    def finish(self) -> list[int]:
        """The tokens of what was held back at the end of the word."""
        rest, self.pending = self.table.merge(self.pending), b""
        return rest


class Codec:
    """Encodes and decodes whole texts with one merge table."""

    def __init__(self, source: str):
        self.table = MergeTable(source)
        self.ahead = lookahead(self.table)
        self.known: dict[str, list[int]] = {}
        self.chunks = ChunkedEncoder(self._encode_chunk, self.table.special)
        top = max(self.table.bytes_of) + 1
        self.decimals = [str(i) for i in range(top)]
        self.pieces = [self.table.bytes_of.get(i, b"") for i in range(top)]

    def _encode_word(self, word: str) -> list[int]:
        data = word.encode()
        if len(data) > self.ahead:
            t = Transducer(self.table, self.ahead)
            return [*t.feed(data), *t.finish()]
        if len(self.known) > 300_000:
            self.known.clear()
        ids = self.known[word] = self.table.merge(data)
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        known = self.known
        ids = [i for w in words(chunk) for i in (known.get(w) or self._encode_word(w))]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> Iterator[list[int]]:
        """Token ids of ``text``, a segment at a time."""
        for ids in self.chunks.encode(text):
            yield np.frombuffer(ids, dtype="<u4").tolist()

    def decode(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of the ids, a segment at a time; a character split over tokens waits for its rest."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield state.decode(b"".join([self.pieces[i] for i in part]))
        yield state.decode(b"", final=True)


_codecs: dict[int, Codec] = {}


def codec(source: str) -> Codec:
    """The codec of a tokenizer file's text, made once per process."""
    key = hash(source)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(source)
    return _codecs[key]


def _round_trip(source):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(source.value)
        for batch in batches:
            counts, id_hashes, text_hashes = [], [], []
            for text in batch.column(1):
                n, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()

                def parts(text=text.as_py() or "", of_ids=of_ids):
                    nonlocal n
                    for ids in c.encode(text):
                        if ids:
                            of_ids.update(("," if n else "").encode()
                                          + ",".join([c.decimals[i] for i in ids]).encode())
                            n += len(ids)
                            yield ids

                for piece in c.decode(parts()):
                    of_text.update(piece.encode())
                counts.append(n)
                id_hashes.append(of_ids.hexdigest())
                text_hashes.append(of_text.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()),
                 pa.array(text_hashes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _encoded(source):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(source.value)
        for batch in batches:
            ids = [[i for part in c.encode(t.as_py() or "") for i in part]
                   for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return run


def _decoded(source):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(source.value)
        for batch in batches:
            texts = ["".join(c.decode([[i for i in ids.as_py() or [] if i is not None]]))
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])
    return run


def _shared(df: DataFrame, tokenizer_file: str):
    """The tokenizer file's text, read once and sent to every executor (about 1.5 MB)."""
    ship_package(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each text; a null text has none."""
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _encoded(_shared(docs, tokenizer_file)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` of each list of ids; null ids count as none."""
    return encoded.select("doc_id", F.col("ids").cast("array<int>")).mapInArrow(
        _decoded(_shared(encoded, tokenizer_file)),
        f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encodes each text, decodes the ids again, and keeps digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded text), a row per input
    row.  A null text counts as empty.  Neither ids nor text are held whole,
    so a very long document needs no more memory than a short one.
    """
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _round_trip(_shared(docs, tokenizer_file)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
        "ids_sha256 string, decoded_sha256 string")
