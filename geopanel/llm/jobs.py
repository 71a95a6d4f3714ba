"""Text jobs over a folder of Parquet tables, each a function of (spark, folder).

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import (bpe, fingerprints, language, lexical_search, near_dedup, packing, quality,
                          simhash, substring_dedup, token_counts, topk, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def neighbour_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike neighbours are."""
    return fingerprints.neighbour_comparison(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again, as digests."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"),
                                  _tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed in training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary, by_bytes = token_counts.read_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    return token_counts.token_counts(_table(spark, folder, "documents"), vocabulary, by_bytes)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and top-grade probability of every document, and whether to keep it."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, quality.checks_passed(_table(spark, folder, "labels")), top_grade=2)
    return quality.grade(docs, model).withColumn("kept", F.col("top_probability")
                                                 >= quality.LEAST_PROBABILITY)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without a fifth of them held out."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~language.is_held_out()))
    return language.identify(docs, model).withColumn("held_out", language.is_held_out())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def web_archive_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text records for every stored page.

    The pages carry no capture date, so their records state the epoch.
    """
    responses = warc.page_responses(_table(spark, folder, "pages"), "1970-01-01T00:00:00Z")
    return warc.derive_records(responses)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 repeated words are removed."""
    return substring_dedup.kept_word_digests(_table(spark, folder, "documents"))


def passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for every benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))
