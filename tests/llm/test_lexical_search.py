"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geopanel.llm import lexical_search
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def every_score(docs: list[tuple[int, str | None]], items: dict[int, str | None], k: int) -> list[tuple]:
    texts = [(i, c) for i, t in docs if (c := Counter(terms_of(t)))]
    n_docs, total = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = []
    for item_id, text in items.items():
        scores = []
        for doc_id, c in texts:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -minus)
                for rank, (minus, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture
def docs(spark):
    rnd = random.Random(1)
    rows = odd_documents() + [document(i, prose(i, rnd.randint(1, 300))) for i in range(100, 500)]
    # Copies score alike, so their order is decided by doc_id.
    rows += [document(i + 1000, prose(i, 50) + ", Émile-42 É") for i in range(20)]
    rows += [document(i + 2000, prose(i, 50) + ", Émile-42 É") for i in range(20)]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS).repartition(5)


def items(spark):
    texts = {i: prose(i, 12) for i in range(25)}
    texts |= {50: None, 51: "", 52: "...", 53: "not there", 54: "ÉMILE 42 same SAME words", 55: "a a one"}
    return texts, spark.createDataFrame(list(texts.items()), "item_id long, text string")


def test_ranks_equal_those_of_all_scores(spark, docs):
    texts, table = items(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = lexical_search.search(docs.withColumn("score", F.lit("clash")), table.union(table))
    assert sorted(map(tuple, got.collect())) == every_score(rows, texts, 10)


def test_narrow_sketches_and_small_blocks_change_nothing(docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLOTS", 7)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    rows = [(i, c) for i, t in rows if (c := Counter(lexical_search.terms(t)))]
    corpus = lexical_search.Corpus(len(rows), sum(sum(c.values()) for _, c in rows),
                                   Counter(t for _, c in rows for t in c))
    texts = {i: prose(i, 12) for i in range(25)}
    queries = [lexical_search._Query(i, lexical_search.terms(t.encode()), corpus, 10)
               for i, t in texts.items()]
    scored = 0
    for start in range(0, len(rows), 50):
        ids, counts = zip(*rows[start:start + 50], strict=True)
        shares = [corpus.length_share(sum(c.values())) for c in counts]
        sketches = lexical_search.sketch_block(counts, shares)
        scored += sum(q.search(sketches, ids, counts, shares) for q in queries)
    got = [(q.item_id, rank, -minus, score) for q in queries
           for rank, (score, minus) in enumerate(sorted(q.best, reverse=True), 1)]
    assert sorted(got) == every_score([(r.doc_id, r.text) for r in docs.collect()], texts, 10)
    assert scored < len(rows) * len(queries)


def test_queries_in_several_blocks(spark, docs, monkeypatch):
    texts, table = items(spark)
    whole = sorted(map(tuple, lexical_search.search(docs, table).collect()))
    monkeypatch.setattr(lexical_search, "_QUERY_BYTES_AT_ONCE", 500)
    assert sorted(map(tuple, lexical_search.search(docs, table).collect())) == whole


def test_empty_tables(spark, docs):
    _, table = items(spark)
    assert lexical_search.search(docs.where(F.lit(False)), table).count() == 0
    assert lexical_search.search(docs, table.where(F.lit(False))).count() == 0
