"""The corpus pipeline end to end on made-up documents."""

from __future__ import annotations

import corpus_pipeline
from geopanel.llm import near_dedup
from tests.llm.rows import DOCUMENT_COLUMNS, document, odd_documents, prose


def test_stages_take_effect(spark, tmp_path):
    shared = prose(77, 60)
    docs = odd_documents() + [document(100 + k, prose(k, 80), "aa") for k in range(40)]
    docs += [document(300, f"{prose(900, 50)} {shared}", "aa"), document(301, f"{shared} {prose(901, 50)}", "aa"),
             document(302, prose(5, 80) + " end", "aa")]
    spark.createDataFrame(docs, DOCUMENT_COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(100 + k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    frame = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        frame = stage(spark, frame, str(tmp_path))
        if name != "packing":
            assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            seen[name] = {r["doc_id"]: r["text"] for r in frame.collect()}
    assert set(range(100, 140)) <= set(seen["language"]) and 1 not in seen["language"]
    assert 302 not in seen["near_duplicates"] and 105 in seen["near_duplicates"]
    assert seen["repeated_passages"][301].split() == prose(901, 50).split()
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in result.collect()} == set(seen["repeated_passages"])


def test_near_duplicates_are_told_by_runs_of_five_words(spark):
    words = prose(3, 42).split()
    edited = [*words[:20], "edited", *words[21:]]
    # 35 of 43 runs of four words are common to both texts, but 33 of 43 runs of five.
    docs = spark.createDataFrame([document(1, " ".join(words)), document(2, " ".join(edited))],
                                 DOCUMENT_COLUMNS)
    assert near_dedup.without_near_duplicates(docs).count() == 1
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").count() == 2


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
