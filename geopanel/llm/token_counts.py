"""Counts the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a word.
A Viterbi pass over those matches carries only the best score and the number
of pieces that reach it.  Ties go the way of the tokenizer itself: of equally
good ways to reach a position, the one whose last piece starts first wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.session import ship_package

WORD_MARK = "▁"
# How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the pieces of texts under a vocabulary of (piece, log-probability).

    With ``byte_fallback`` an unknown character costs one token per UTF-8
    byte; otherwise a run of unknown characters is one unknown token.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], byte_fallback: bool,
                 limit: int = 700_000):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece and piece not in self.pieces:
                self.pieces.add_word(piece, (len(piece), score))
        if len(self.pieces):
            self.pieces.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.known: dict[str, int] = {}
        self.limit = limit

    def count(self, text: str) -> int:
        """Tokens of a whole text; words start at spaces and carry a word mark."""
        if not text:
            return 0
        total = 0
        known = self.known
        words = text.replace(WORD_MARK, " ").split(" ")
        for word in words[1:] if not words[0] else words:
            n = known.get(word)
            if n is None:
                n = self.count_word(WORD_MARK + word)
                if len(word) <= 48:
                    if len(known) > self.limit:
                        known.clear()
                    known[word] = n
            total += n
        return total

    def count_word(self, word: str) -> int:
        """Pieces on the best path through one word."""
        n = len(word)
        scores = [0.0] + [-math.inf] * n
        counts = [0] * (n + 1)
        # Whether the best path to a position ends in an unknown character.
        unknown = bytearray(n + 1)
        done = 0

        def close(until: int) -> int:
            """Settles positions up to ``until``: those no one-character piece ends at."""
            for end in range(done + 1, until + 1):
                if not single[end]:
                    score = scores[end - 1] + self.unknown
                    if scores[end] == -math.inf or score > scores[end]:
                        scores[end] = score
                        if self.byte_fallback:
                            counts[end] = counts[end - 1] + len(word[end - 1].encode())
                        else:
                            counts[end] = counts[end - 1] + (not unknown[end - 1])
                            unknown[end] = 1
            return until

        single = bytearray(n + 1)
        for last, (length, piece_score) in self.pieces.iter(word) if len(self.pieces) else ():
            end = last + 1
            if end - 1 > done:
                done = close(end - 1)
            start = end - length
            score = scores[start] + piece_score
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[start] + 1
            if length == 1:
                single[end] = 1
        close(n)
        return counts[n]


def read_vocabulary(model_file: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces with log-probabilities from a SentencePiece model, and whether it falls back to bytes.

    A unigram model brings its own scores.  A merge-based model has only the
    order in which its pieces were made; their probabilities are then taken to
    follow Zipf's law, one over the place in that order.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                     or model.is_unused(i))]
    by_bytes = any(model.is_byte(i) for i in range(model.get_piece_size()))
    scores = [model.get_score(i) for i in usual]
    if all(s == int(s) for s in scores):
        harmonic = math.log(sum(1 / k for k in range(1, len(usual) + 1)))
        scores = [-math.log(k) - harmonic for k in range(1, len(usual) + 1)]
    return [(model.id_to_piece(i), s) for i, s in zip(usual, scores, strict=True)], by_bytes


_counters: dict[tuple, PieceCounter] = {}


def _count(shared, byte_fallback: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (shared.value, byte_fallback)
        if key not in _counters:
            _counters.clear()
            _counters[key] = PieceCounter(list(shared.value), byte_fallback)
        counter = _counters[key]
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_tokens"])
    return run


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]],
                 byte_fallback: bool) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every text, a row per input row.

    A null text counts as empty and has no tokens.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _count(shared, byte_fallback),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")
