"""Winnowing against its definition, and the neighbour comparison against plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geopanel.llm import fingerprints, hashing
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents, prose


def positions_by_definition(data: np.ndarray, gram: int, window: int) -> list[int]:
    gram = min(gram, len(data))
    hashes = [int(hashing.range_hashes(hashing.prefix_sums(data[i:i + gram]),
                                       np.array([0]), np.array([gram]))[0]) >> 20
              for i in range(len(data) - gram + 1)]
    window = min(window, len(hashes))
    chosen: list[int] = []
    for i in range(len(hashes) - window + 1):
        low = min(hashes[i:i + window])
        at = max(j for j in range(i, i + window) if hashes[j] == low)
        if not chosen or chosen[-1] != at:
            chosen.append(at)
    return chosen


@settings(max_examples=150, deadline=None)
@given(st.text("ab", min_size=1, max_size=200), st.integers(1, 8), st.integers(1, 12))
def test_chosen_positions(text, gram, window):
    data = np.frombuffer(text.encode(), np.uint8)
    assert fingerprints.winnow(data, gram, window)[1].tolist() \
        == positions_by_definition(data, gram, window)


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    data = np.frombuffer(prose(4, 300).encode(), np.uint8)
    whole = fingerprints.winnow(data)
    monkeypatch.setattr(fingerprints, "_SEGMENT", 70)
    cut = fingerprints.winnow(data)
    assert whole[0].tolist() == cut[0].tolist() and whole[1].tolist() == cut[1].tolist()


def test_a_shared_passage_of_the_guaranteed_length_is_found():
    shared = prose(5, 60)[:fingerprints.GRAM_BYTES + fingerprints.WINDOW - 1]
    a, b = (np.frombuffer((prose(k, 50) + shared + prose(k + 1, 50)).encode(), np.uint8)
            for k in (10, 20))
    assert set(fingerprints.winnow(a)[0]) & set(fingerprints.winnow(b)[0])


def test_short_half_edited_texts_are_near(spark):
    docs = [document(k, prose(k, 40)[:22 + 2 * k]) for k in range(60)]
    rows = fingerprints.neighbour_comparison(spark.createDataFrame(docs, DOCUMENT_COLUMNS)).collect()
    assert len(rows) == 60 and all(r["near_edited"] > 0 for r in rows)


@pytest.mark.parametrize("text", ["", "a", "short", prose(3, 400)])
def test_fingerprint_text_keeps_hashes_and_positions(text):
    hashes, positions = fingerprints.winnow(np.frombuffer(text.encode(), np.uint8))
    written = fingerprints.as_text(hashes, positions)
    assert len(written) == 8 * len(hashes)
    read = fingerprints.from_text(written)
    assert read[0].tolist() == hashes.tolist() and read[1].tolist() == positions.tolist()
    ends = np.array([0, (1 << 44) - 1], np.uint64)
    assert fingerprints.from_text(fingerprints.as_text(ends, np.array([0, 15])))[0].tolist() == ends.tolist()
    with pytest.raises(ValueError, match="windows of over 15"):
        fingerprints.as_text(ends, np.array([0, 16]))


@pytest.mark.parametrize("n", [0, 1, 2, 12])
def test_neighbours(spark, n):
    docs = odd_documents()[:n]
    rows = fingerprints.neighbour_comparison(spark.createDataFrame(docs, DOCUMENT_COLUMNS)).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(docs) == len(got)
    order = sorted(((d[0], d[1] or "") for d in docs), reverse=True)
    for k, (doc_id, text) in enumerate(order):
        following = order[(k + 1) % len(order)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        r = got[doc_id]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (r["fingerprint"] == r["edited_fingerprint"]) or edited != text
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    for a, b in zip(order, order[1:], strict=False):
        if a[1] == b[1]:
            assert got[a[0]]["fingerprint"] == got[b[0]]["fingerprint"]
            assert got[a[0]]["near_next"] == 1


def test_likeness_is_that_of_the_sets_of_chosen_grams(spark):
    texts = {k: prose(k // 2, 30 + k) for k in range(9)}
    rows = fingerprints.neighbour_comparison(
        spark.createDataFrame([document(k, t) for k, t in texts.items()], DOCUMENT_COLUMNS)).collect()

    def chosen(text: str) -> set[str]:
        # The invented words are ASCII, so bytes are characters.
        at = positions_by_definition(np.frombuffer(text.encode(), np.uint8), fingerprints.GRAM_BYTES,
                                     fingerprints.WINDOW)
        return {text[i:i + fingerprints.GRAM_BYTES] for i in at}

    def alike(a: str, b: str) -> float:
        return len(chosen(a) & chosen(b)) / len(chosen(a) | chosen(b))

    for r in rows:
        text, following = texts[r["doc_id"]], texts[(r["doc_id"] - 1) % 9]
        half = len(text) // 2
        assert r["near_edited"] == pytest.approx(alike(text, text[:len(text) - half] + following[:half]))
        assert r["near_next"] == pytest.approx(alike(text, following))
    assert 0.2 < sum(r["near_edited"] for r in rows) / 9 < 0.9
