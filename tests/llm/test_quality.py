"""Ordinal quality grades, by held-out accuracy on invented texts."""

from __future__ import annotations

import random

import numpy as np

from geopanel.llm import quality
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents, prose


def rated_text(grade: int, seed: int) -> str:
    """Made-up prose; lower grades shout or hold a made-up rude word."""
    rnd = random.Random(seed)
    words = prose(seed, rnd.randint(30, 80)).split()
    if grade < 2:
        words[rnd.randrange(len(words))] = rnd.choice(["grumblefop", "snorkwit"])
    if grade == 0:
        words = [w.upper() + "!!" for w in words]
    return " ".join(words)


def test_held_out_grades(spark):
    grades = {100 + k: k % 3 for k in range(900)}
    docs = [document(i, rated_text(g, i)) for i, g in grades.items()] + odd_documents()
    df = spark.createDataFrame(docs, DOCUMENT_COLUMNS)
    ratings = spark.createDataFrame([(i, g) for i, g in grades.items() if i % 3 != i // 3 % 3]
                                    + [(None, 1), (5, None), (99_999, 2)], "doc_id long, grade int")
    model = quality.train(df, ratings, top_grade=2, per_grade=200)
    assert (np.diff(model.thresholds) > 0).all()
    rows = {r["doc_id"]: r for r in quality.grade(df, model).collect()}
    assert len(rows) == len(docs)
    held_out = [i for i in grades if i % 3 == i // 3 % 3]
    assert np.mean([round(rows[i]["expected_grade"]) == grades[i] for i in held_out]) > 0.95
    kept = quality.select(df, model)
    assert kept.columns == df.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert np.mean([(i in ids) == (grades[i] == 2) for i in held_out]) > 0.97


def test_without_ratings_and_without_rows(spark):
    df = spark.createDataFrame(odd_documents(), DOCUMENT_COLUMNS)
    none = spark.createDataFrame([], "doc_id long, grade int")
    model = quality.train(df, none, top_grade=2)
    assert {r["top_probability"] for r in quality.grade(df, model).collect()} == {0.5}
    assert quality.grade(df.limit(0), model).collect() == []


def test_grades_count_the_checks_passed(spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, 0), (4, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["grade"] for r in quality.checks_passed(labels).collect()}
    assert got == {1: 2, 2: 0, 3: None, 4: 1}
