"""Token counts against the unigram model of the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from geopanel.llm import token_counts
from tests.llm.rows import DOCUMENT_COLUMNS, odd_documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library(vocabulary, by_bytes: bool) -> Tokenizer:
    extra = [(f"<0x{b:02X}>", -1.0) for b in range(256)] if by_bytes else []
    pieces = [*vocabulary, *extra, ("<unk>", 0.0)]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=len(pieces) - 1, byte_fallback=by_bytes))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.mark.parametrize("by_bytes", [True, False])
def test_ties_and_unknown_characters(by_bytes):
    # Whole-number scores make many ways to cut a word equally good.
    rnd = random.Random(1)
    pieces = {"▁", "a", "b"} | {"".join(rnd.choices("▁abc", k=rnd.randint(2, 4))) for _ in range(40)}
    vocabulary = [(p, float(-rnd.randint(1, 4))) for p in sorted(pieces) if "▁" not in p[1:]]
    counter = token_counts.PieceCounter(vocabulary, by_bytes)
    expected = library(vocabulary, by_bytes)
    for _ in range(500):
        text = "".join(rnd.choices("aaabbbccé▁ ", k=rnd.randint(0, 25)))
        assert counter.count(text) == len(expected.encode(text).ids), text


def test_a_whole_vocabulary(spark):
    vocabulary, by_bytes = token_counts.read_vocabulary(FILE)
    expected = library(vocabulary, by_bytes)
    texts = {d[0]: d[1] or "" for d in odd_documents()} | {50 + k: prose(k, 200) for k in range(20)}
    df = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], DOCUMENT_COLUMNS)
    rows = token_counts.token_counts(df, vocabulary, by_bytes).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} \
        == {i: len(expected.encode(t).ids) for i, t in texts.items()}
    assert token_counts.token_counts(df.limit(0), vocabulary, by_bytes).collect() == []


def test_vocabularies_with_a_common_beginning_are_told_apart(spark):
    shared = [(f"<{k}>", -9.0) for k in range(60)] + [(c, -5.0) for c in "▁abcdef"]
    docs = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string").coalesce(1)
    counts = [token_counts.token_counts(docs, [*shared, last], False).first()["n_tokens"]
              for last in (("▁abcdef", -1.0), ("zzz", -1.0))]
    assert counts == [1, 7]
