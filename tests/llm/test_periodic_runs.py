"""Periodic runs against a search of every period, word by word."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from geopanel.llm import periodic_runs as pr
from tests.llm.rows import DOCUMENT_COLUMNS, odd_documents


def every_run(words: list) -> list[tuple[int, int, int]]:
    """All runs by trying each period at each place."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                # The smallest period wins: shorter ones came first.
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def kept_words(words: list, runs: list) -> list:
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def periodic_words(rnd: random.Random) -> list[str]:
    """Made-up words with planted repeats of all sizes."""
    out = []
    while len(out) < rnd.randint(1, 160):
        unit = rnd.choices("abc", k=rnd.randint(1, 9))
        out += (unit * rnd.randint(1, 8))[:rnd.randint(1, 60)]
    return out


def test_runs_equal_those_of_every_period():
    rnd = random.Random(5)
    for _ in range(1500):
        words = periodic_words(rnd)
        numbers = pr._numbered([w.encode() for w in words], 0)
        assert [tuple(r) for r in pr.find_runs(numbers).tolist()] == every_run(words)


def test_few_repeats_are_refused():
    with pytest.raises(ValueError):
        pr.find_runs(pr._numbered([b"a"], 0), least_repeats=2)


@pytest.fixture
def docs(spark):
    rnd = random.Random(9)
    rows = [(i, " ".join(periodic_words(rnd)), "xx", "made-up", 0) for i in range(100, 160)]
    return spark.createDataFrame(rows + odd_documents(), DOCUMENT_COLUMNS).repartition(3)


def test_summary_of_each_document(docs, monkeypatch):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in pr.run_summary(docs).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = [] if text is None else text.encode().split()
        if len(words) > 10_000:
            continue
        runs, row = every_run(words), got[doc_id]
        lines = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(kept_words(words, runs))).hexdigest()
        if runs:
            s, length, q = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
            assert (row.start, row.length, row.period) == (s, length, q)
            assert row.exponent_milli == 1000 * length // q
        else:
            assert (row.start, row.length, row.period, row.exponent_milli) == (None,) * 4


def test_listed_runs_and_collapsed_texts(docs):
    listed = {}
    for r in pr.periodic_runs(docs).collect():
        listed.setdefault(r.doc_id, []).append((r.start, r.length, r.period))
    before = {r.doc_id: r for r in docs.collect()}
    for after in pr.without_repetition(docs).collect():
        old = before[after.doc_id]
        assert after.lang == old.lang
        runs = sorted(listed.get(after.doc_id, []))
        if runs:
            assert after.text.split() == kept_words(old.text.split(), runs)
        else:
            assert after.text == old.text
    assert listed[10] == [(0, 5_000, 1)]


def test_empty_table(docs):
    none = docs.where(F.lit(False))
    assert pr.run_summary(none).count() == pr.periodic_runs(none).count() == 0
    assert pr.without_repetition(none).columns == docs.columns
