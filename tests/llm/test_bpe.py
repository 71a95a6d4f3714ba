"""Byte-level BPE against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from geopanel.llm import bpe
from tests.llm.rows import DOCUMENT_COLUMNS, odd_documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def codec():
    with open(FILE, encoding="utf-8") as f:
        return bpe.Codec(f.read())


def ids(codec, text: str) -> list[int]:
    return [i for part in codec.encode(text) for i in part]


def test_unusual_texts(codec, library):
    texts = ["", " ", "  a  b \n c  ", "a<|endoftext|> b  <|endoftext|>", "don't  we'll\t\tx ",
             "x  y 　z", "\x1c a \x1f  b\x85 c\xa0\xa0d", "12345 ¼½ ²_x", "日本語 😀😀",
             "ǅß ɐɑ", prose(1, 500)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(codec, text) == expected
        assert "".join(codec.decode([expected])) == library.decode(expected,
                                                                   skip_special_tokens=False)


def test_words_far_longer_than_the_lookahead(codec, library):
    rnd = random.Random(2)
    tokens = [b.decode() for b in codec.table.bytes_of.values() if b.isalpha()]
    texts = ["a" * 5000, " " * 3000 + "x", "=" * 4000 + "-" * 3000,
             "".join(rnd.choices("abcdefghij", k=6000))]
    texts += ["".join(rnd.choices(tokens, k=600)) for _ in range(40)]
    for text in texts:
        assert ids(codec, text) == library.encode(text, add_special_tokens=False).ids


def test_the_transducer_holds_back_a_bounded_part(codec):
    t = bpe.Transducer(codec.table, codec.ahead)
    word = ("theringandtion" * 2000).encode()
    out = []
    for start in range(0, len(word), 7):
        out += t.feed(word[start:start + 7])
        assert len(t.pending) <= 2 * codec.ahead + 7
    assert out + t.finish() == codec.table.merge(word)


def test_digests(spark, library):
    docs = odd_documents()
    df = spark.createDataFrame(docs, DOCUMENT_COLUMNS)
    rows = {r["doc_id"]: r for r in bpe.round_trip_digests(df, FILE).collect()}
    for doc_id, text, *_ in docs:
        expected = library.encode(text or "", add_special_tokens=False).ids
        r = rows[doc_id]
        assert r["n_tokens"] == len(expected)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_encode_and_decode_tables(spark):
    df = spark.createDataFrame(odd_documents(), DOCUMENT_COLUMNS)
    back = bpe.decode(bpe.encode(df, FILE), FILE).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {d[0]: d[1] or "" for d in odd_documents()}
    assert bpe.encode(df.limit(0), FILE).collect() == []
