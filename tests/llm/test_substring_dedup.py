"""Repeated-passage removal against a word-by-word comparison."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from geopanel.llm import substring_dedup
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents, prose


def without_repeats(docs: list[tuple], passage: int) -> dict[int, tuple[list[str], int]]:
    """Kept words and the number of removed ones, from the definition."""
    seen, out = set(), {}
    for doc_id, text in sorted((d[0], d[1] or "") for d in docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for i in range(len(words) - passage + 1):
            window = tuple(words[i:i + passage])
            if window in seen:
                gone.update(range(i, i + passage))
            seen.add(window)
        out[doc_id] = [w for i, w in enumerate(words) if i not in gone], len(gone)
    return out


def shared_passages(seed: int) -> list[tuple]:
    """Documents that share passages of 15 to 60 words at any offset."""
    rnd = random.Random(seed)
    common = [prose(seed + k, n).split() for k, n in enumerate((15, 19, 20, 21, 35, 60))]
    docs = []
    for k in range(60):
        words: list[str] = []
        for _ in range(rnd.randint(1, 5)):
            words += prose(rnd.randrange(10**9), rnd.randint(0, 25)).split()
            part = rnd.choice(common)
            words += part[rnd.randint(0, 3):]
        docs.append(document(1000 - 7 * k, "  ".join(words)))
    return docs


@pytest.mark.parametrize("docs", [odd_documents(), shared_passages(1), shared_passages(50)])
def test_removed_words(spark, docs):
    df = spark.createDataFrame(docs, DOCUMENT_COLUMNS)
    rows = {r["doc_id"]: r for r in substring_dedup.kept_word_digests(df).collect()}
    expected = without_repeats(docs, 20)
    assert set(rows) == set(expected)
    for doc_id, (kept, gone) in expected.items():
        r = rows[doc_id]
        assert (r["n_words"], r["n_removed"]) == (len(kept) + gone, gone)
        assert r["kept_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_texts_keep_everything_else(spark):
    docs = shared_passages(3)
    df = spark.createDataFrame(docs, DOCUMENT_COLUMNS)
    shorter = substring_dedup.without_repeats(df)
    assert shorter.columns == df.columns
    expected = without_repeats(docs, 20)
    before = {d[0]: d for d in docs}
    for r in shorter.collect():
        assert r["text"].split() == expected[r["doc_id"]][0]
        assert tuple(r)[2:] == before[r["doc_id"]][2:]
        if not expected[r["doc_id"]][1]:
            assert r["text"] == before[r["doc_id"]][1]


def test_repeated_ids_missing_ids_and_clashing_columns(spark):
    text = prose(9, 30)
    df = spark.createDataFrame(
        [(1, text, 1, "a"), (1, text, 2, "b"), (2, text, 3, "c"), (None, text, 4, "d")],
        "doc_id int, text string, text_key int, places string")
    got = {r["text_key"]: r["text"] for r in substring_dedup.without_repeats(df).collect()}
    assert got == {1: text, 2: text, 3: "", 4: text}
    assert substring_dedup.kept_word_digests(df.limit(0)).collect() == []


@pytest.mark.parametrize("buckets", [200, 211, 256])
def test_document_lists_of_all_tasks_spread_over_the_buckets(monkeypatch, buckets):
    homes = []
    for task in range(buckets):
        monkeypatch.setattr(substring_dedup.TaskContext, "get",
                            lambda task=task: SimpleNamespace(partitionId=lambda: task))
        spreader = substring_dedup._Spreader(buckets, True)
        spreader.add(1, 1, 1, np.array([0]), np.array([5], np.uint64))
        homes.append(spreader.packed().to_pylist()[0]["bucket"])
    assert max(Counter(homes).values()) <= 3


def test_one_passage_in_every_document_and_many_partitions(spark):
    docs = [document(k, f"{prose(k, 12)} {prose(0, 30)} {prose(k + 500, 12)}") for k in range(200)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = substring_dedup.kept_word_digests(spark.createDataFrame(docs, DOCUMENT_COLUMNS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = without_repeats(docs, 20)
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {k: gone for k, (_, gone) in expected.items()}
    assert sum(r["n_removed"] > 0 for r in rows) == 199


def test_few_partitions_do_not_make_large_buckets(spark):
    docs = [document(k, prose(k, 200)) for k in range(200)]

    def choose(blobs):
        items = sum(len(b["low"]) // 2 for b in blobs)
        if items > 1000:
            raise ValueError(f"{items} items are compared at once")
        return np.zeros(items, dtype=bool)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        texts = spark.createDataFrame(docs, DOCUMENT_COLUMNS) \
            .selectExpr("doc_id", "xxhash64(text) text_key", "text")
        marked = substring_dedup._marked(texts, substring_dedup._anchors(10, 20), False, choose)
        assert marked.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
