"""Language identification on invented languages, by held-out accuracy."""

from __future__ import annotations

import random
import string
import zlib

import numpy as np

from geopanel.llm import language
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents

# Invented languages: each has syllables of its own and some in common.
TONGUES = {"aa": ["ka", "lo", "mi", "na"], "bb": ["sch", "ung", "ber", "na"],
           "cc": ["eau", "oi", "ré", "mi"]}


def text_in(tongue: str, seed: int) -> str:
    rnd = random.Random(f"{tongue}{seed}")
    return " ".join("".join(rnd.choices(TONGUES[tongue], k=3)) for _ in range(rnd.randint(5, 60)))


def labelled(n: int) -> list[tuple]:
    return [document(100 + k, text_in(t, k), t) for k in range(n) for t in [sorted(TONGUES)[k % 3]]]


def test_held_out_accuracy_and_odd_texts(spark):
    df = spark.createDataFrame(labelled(400) + odd_documents(), DOCUMENT_COLUMNS)
    known = df.where("doc_id >= 100")
    model = language.train(known.where(~language.is_held_out()), per_language=60, landmarks=40)
    assert model.languages == ("aa", "bb", "cc")
    rows = language.identify(df, model).collect()
    assert len(rows) == df.count()
    truth = {r["doc_id"]: r["lang"] for r in known.where(language.is_held_out()).collect()}
    found = {r["doc_id"]: r for r in rows}
    assert np.mean([found[i]["lang_pred"] == lang for i, lang in truth.items()]) > 0.98
    for doc_id in (1, 2, 3, 12):
        assert (found[doc_id]["lang_pred"], found[doc_id]["score"]) == ("und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in rows)
    kept = language.select(df, model)
    assert kept.columns == df.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert not ids & {1, 2, 3, 12} and len(ids & set(truth)) >= 0.98 * len(truth)


def test_texts_in_no_learned_language_are_left_out(spark):
    model = language.train(spark.createDataFrame(labelled(300), DOCUMENT_COLUMNS))
    # Made up for the test: two more languages, and letters in random order.
    rnd = random.Random(5)
    foreign = [" ".join("".join(rnd.choices(syllables, k=3)) for _ in range(12))
               for syllables in (["pek", "vud", "hyt", "gof"], ["жи", "ру", "ты", "де"])
               for _ in range(20)]
    foreign += ["".join(rnd.choices(string.ascii_lowercase + " ", k=200)) for _ in range(20)]
    known = [text_in(t, 1000 + k) for k in range(20) for t in TONGUES]
    df = spark.createDataFrame([document(k, text) for k, text in enumerate(known + foreign)],
                               DOCUMENT_COLUMNS)
    kept = {r["doc_id"] for r in language.select(df, model).collect()}
    assert kept == set(range(len(known)))


def test_without_labels_every_text_is_undetermined(spark):
    df = spark.createDataFrame([document(1, "some words", None)], DOCUMENT_COLUMNS)
    model = language.train(df)
    assert [r["lang_pred"] for r in language.identify(df, model).collect()] == ["und"]
    assert language.identify(df.limit(0), model).collect() == []


def grams(text: str) -> set[bytes]:
    data = text.lower().encode()
    return {data[i:i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}


def test_folded_weights_equal_kernel_ridge_regression():
    texts = [text_in(t, k) for k in range(20) for t in TONGUES]
    others = [text_in(t, 100 + k) for k in range(5) for t in TONGUES]
    truth = [t for _ in range(20) for t in TONGUES]
    model = language.fit(np.array([language.gram_presence(t) for t in texts]), truth, landmarks=60)

    def kernel(a: str, b: str) -> float:
        x, y = grams(a), grams(b)
        return len(x & y) / (len(x) * len(y)) ** 0.5

    # With every text a landmark the regression is exact; each text weighs 1/20, each language 1.
    own = np.array([[kernel(a, b) for b in texts] for a in texts])
    targets = np.array([[1.0 if name == t else -1.0 for name in model.languages] for t in truth])
    expected = np.array([[kernel(a, b) for b in texts] for a in others]) \
        @ np.linalg.solve(own + 20 * 1e-3 * np.eye(60), targets)
    got = model.scores(np.array([language.gram_presence(t) for t in others], dtype=np.float32))
    # Two n-grams can share a slot, which changes a kernel value by little.
    assert np.abs(got - expected).max() < 0.02


def test_length_changes_neither_language_nor_selection(spark):
    model = language.train(spark.createDataFrame(labelled(300), DOCUMENT_COLUMNS))
    joined = [" ".join(text_in(t, 2000 + k) for k in range(n)) for t in TONGUES for n in (1, 30, 3000)]
    assert max(map(len, joined)) > 500_000
    # Made up for the test: a language that was never learned.
    foreign = ["".join(random.Random(n).choices("pek vud hyt gof ", k=n)) for n in (300, 30_000, 600_000)]
    df = spark.createDataFrame([document(k, t) for k, t in enumerate(joined + foreign)], DOCUMENT_COLUMNS)
    assert {r["doc_id"] for r in language.select(df, model).collect()} == set(range(len(joined)))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(df, model).collect()}
    assert [found[k] for k in range(len(joined))] == [t for t in TONGUES for _ in range(3)]


def test_held_out_documents_by_their_checksum(spark):
    held = {r["id"] for r in spark.range(300).where(language.is_held_out("id")).collect()}
    assert held == {i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0}
