"""SimHash groups against plain fingerprints and a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from geopanel.llm import simhash
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), seed=42)
              for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(bits: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in bits}

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(bits)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if (bits[a] ^ bits[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: root(i) for i in ids}


@pytest.mark.parametrize(("n", "radius"), [(1, 2), (63, 2), (64, 3), (300, 2), (700, 5)])
def test_bit_sliced_pairs_equal_counted_bits(n, radius):
    rnd = np.random.default_rng(n)
    centres = rnd.integers(0, 1 << 63, 9, dtype=np.uint64)
    values = centres[rnd.integers(0, 9, n)]
    for _ in range(4):
        values = values ^ (np.uint64(1) << rnd.integers(0, 64, n, dtype=np.uint64))
    got = [set(zip(a.tolist(), b.tolist(), strict=True)) for a, b in simhash.close_pairs(values, radius)]
    v = values.tolist()
    assert set().union(*got) == {(i, j) for i in range(n) for j in range(i)
                                 if (v[i] ^ v[j]).bit_count() <= radius}


@pytest.fixture
def docs(spark):
    rnd = random.Random(3)
    rows = odd_documents()
    for group in range(12):
        words = prose(group, 400).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2):
                changed[rnd.randrange(len(words))] = "changed"
            rows.append(document(100 + 10 * copy + 1000 * group, " ".join(changed)))
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS).repartition(3)


@pytest.mark.parametrize("most_compared", [4096, 2])
def test_groups_equal_those_of_all_pairs(docs, most_compared):
    bits = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    expected = groups_by_all_pairs(bits)
    assert len(set(expected.values())) < len(expected) - 40
    got = simhash.simhash_groups(docs.withColumn("bits", F.lit("clash")), most_compared=most_compared)
    rows = got.collect()
    assert len(rows) == len(bits)
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == bits
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_empty_table_and_repeated_rows(docs):
    assert simhash.simhash_groups(docs.where(F.lit(False))).count() == 0
    one = docs.where("doc_id in (4, 5)")
    rows = simhash.simhash_groups(one.union(one)).collect()
    assert sorted(r.component_id for r in rows) == [4, 4, 5, 5]
