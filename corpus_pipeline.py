"""Prepares a corpus for training: from raw documents to packed token sequences.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame.  All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import language, near_dedup, packing, quality, substring_dedup
from geopanel.session import output_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that most likely pass every quality check, learned from the rated ones."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality.train(docs, quality.checks_passed(labels), top_grade=2)
    return quality.select(docs, model)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    return language.select(docs, language.train(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group that shares most of its runs of five words."""
    return near_dedup.without_near_duplicates(docs, shingle_words=5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that repeat earlier text; ``n_chars`` follows.

    Documents of which nothing is left go.
    """
    return substring_dedup.without_repeats(docs).where(F.length(F.trim("text")) > 0).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table, each on what the one before it wrote.

    The tables are kept under the session's output folder, as
    ``corpus_<stage>``.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, f"corpus_{name}")
        stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
