"""Sequence packing: every token placed once, in about as few sequences as possible."""

from __future__ import annotations

import bisect
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from geopanel.llm import packing
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequences_one_by_one(lengths: list[int], capacity: int) -> int:
    """Best fit, longest first, an item at a time."""
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        k = bisect.bisect_left(rooms, n)
        room = rooms.pop(k) if k < len(rooms) else capacity
        bisect.insort(rooms, room - n)
    return len(rooms)


@pytest.mark.parametrize("seed", range(40))
def test_plan(seed):
    rnd = random.Random(seed)
    capacity = rnd.choice([10, 64, 1024])
    lengths = [max(1, min(capacity, int(rnd.expovariate(5 / capacity))))
               for _ in range(rnd.choice([1, 7, 2000]))]
    counts = Counter(lengths)
    plan = packing.Plan(counts, capacity)
    slots = sorted(plan.slots)
    placed = defaultdict(list)
    for k, (length, rank, first, offset) in enumerate(slots):
        last = k + 1 == len(slots) or slots[k + 1][0] != length
        end = counts[length] if last else slots[k + 1][1]
        for r in range(rank, end):
            placed[first + r - rank].append((offset, length))
    for pieces in placed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    assert Counter(n for pieces in placed.values() for _, n in pieces) == counts
    assert len(placed) == plan.sequences <= 1.01 * sequences_one_by_one(lengths, capacity) + 1


def test_documents_are_placed_whole(spark):
    docs = odd_documents() + [document(100 + k, prose(k, 5 + 17 * k)) for k in range(60)]
    rows = packing.pack(spark.createDataFrame(docs, DOCUMENT_COLUMNS), FILE).collect()
    library = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == {d[0] for d in docs}
    for doc_id, text, *_ in docs:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 1024)))
        assert all(r["length"] == 1024 for r in pieces[1:])
        at = 0
        for r in pieces:
            assert r["start"] == at
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([document(1, "a b"), document(1, "a b"), document(None, "c")],
                               DOCUMENT_COLUMNS)
    rows = packing.pack(df, FILE).collect()
    assert len(rows) == 3 and len({(r["sequence_id"], r["offset"]) for r in rows}) == 3
    assert packing.pack(df.limit(0), FILE).collect() == []
