"""Language identification with a string kernel.

Two texts are as alike as their sets of short byte sequences overlap: the
blended-spectrum presence kernel counts the n-grams of one to four bytes that
both contain, divided by the geometric mean of the two set sizes.  A few
training texts serve as landmarks (the Nystroem method); on the similarities to
them, kernel ridge regression learns one language against the rest.

The regression is linear in the similarities, and those are inner products of
n-gram sets.  So both steps fold into one weight per n-gram and language, and a
batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.sampling import sample_per_label
from geopanel.session import ship_package

SLOTS = 1 << 14
LONGEST_GRAM = 4
PIECE_BYTES = 1 << 14
UNDETERMINED = "und"
# With three or more languages, texts in none of them and random letters score up to
# about 0.55; held-out texts of a few words or with much markup are lost first.
LEAST_SCORE = 0.55
_SEGMENT = 1 << 20
_PIECES_AT_ONCE = 256


def _presence(data: np.ndarray) -> np.ndarray:
    """Which n-gram slots occur in the bytes, as booleans."""
    present = np.zeros(SLOTS, dtype=bool)
    for start in range(0, len(data), _SEGMENT):
        part = data[start:start + _SEGMENT + LONGEST_GRAM - 1].astype(np.uint32)
        gram = part
        for n in range(1, LONGEST_GRAM + 1):
            if n > 1:
                gram = (gram[:-1] << np.uint32(8)) | part[n - 1:]
            # Multiplicative hash; the top 14 bits choose the slot.
            present[(gram * np.uint32(2654435761) + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF))
                    >> np.uint32(18)] = True
    return present


def gram_presence(text: str) -> np.ndarray:
    """Which n-gram slots occur in the lower-cased text, as booleans."""
    return _presence(np.frombuffer(text.lower().encode(), dtype=np.uint8))


def pieces(text: str) -> list[np.ndarray]:
    """The lower-cased text in equal pieces of at most ``PIECE_BYTES``.

    A long text fills ever more slots, whatever its language, so that it would be
    less and less like any other; pieces keep its score from falling with length.
    """
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    return np.array_split(data, -(-len(data) // PIECE_BYTES)) if len(data) else []


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter."""
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """A weight per n-gram slot and language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """One row per text, one column per language; about 1 for its own, -1 for others."""
        size = np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))
        return (presence @ self.weights) / size


def fit(presence: np.ndarray, languages: list[str], landmarks: int = 256,
        ridge: float = 1e-3) -> LanguageModel:
    """Nystroem kernel ridge regression, one language against the rest.

    ``presence`` has a row of booleans per text.  Landmarks are taken evenly
    from the texts in order of language.
    """
    names = tuple(sorted(set(languages)))
    x = presence.astype(np.float64)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    order = np.argsort(np.array(languages), kind="stable")
    chosen = x[order[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]]
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    sound = values > 1e-8 * values.max()
    whiten = vectors[:, sound] / np.sqrt(values[sound])
    mapped = (x @ chosen.T) @ whiten
    targets = np.array([[1.0 if name == own else -1.0 for name in names] for own in languages])
    counts = np.array([languages.count(own) for own in languages], dtype=float)
    weighted = mapped / counts[:, None]
    inner = np.linalg.solve(weighted.T @ mapped + ridge * np.eye(mapped.shape[1]),
                            weighted.T @ targets)
    return LanguageModel(names, (chosen.T @ (whiten @ inner)).astype(np.float32))


def _presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.packbits(gram_presence(t.as_py())).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())],
                                         ["lang", "grams"])


def train(labelled: DataFrame, per_language: int = 300, landmarks: int = 256) -> LanguageModel:
    """Fits a model on about ``per_language`` texts of each ``lang``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.  Rows without a
    language and texts without letters are left out.  Only n-gram sets of 2 KB
    a text come to the driver.  Without any usable row the model knows no
    language.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()) \
        .select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    rows = sample_per_label(usable, "doc_id", "lang", per_language) \
        .where(F.col("text").rlike(r"\p{L}")).select("lang", "text") \
        .mapInArrow(_presence_rows, "lang string, grams binary").collect()
    if not rows:
        return LanguageModel((), np.zeros((SLOTS, 0), np.float32))
    rows.sort(key=lambda r: (r["lang"], bytes(r["grams"])))
    presence = np.unpackbits(np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8)
                             .reshape(len(rows), -1), axis=1)
    return fit(presence, [r["lang"] for r in rows], landmarks)


def _languages(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language and score of each text; a long text has the mean scores of its pieces."""
    total = np.zeros((len(texts), max(1, len(model.languages))))
    parts = np.zeros(len(texts), dtype=np.int64)
    known = [k for k, t in enumerate(texts) if model.languages and has_letter(t)]
    of_texts = ((k, piece) for k in known for piece in pieces(texts[k]))
    while group := list(islice(of_texts, _PIECES_AT_ONCE)):
        owner = np.array([k for k, _ in group])
        np.add.at(total, owner, model.scores(np.array([_presence(p) for _, p in group], dtype=np.float32)))
        np.add.at(parts, owner, 1)
    mean = total / np.maximum(parts, 1)[:, None]
    found = [model.languages[best] if n else UNDETERMINED
             for best, n in zip(mean.argmax(axis=1), parts, strict=True)]
    return found, np.where(parts > 0, np.clip((mean.max(axis=1) + 1) / 2, 0, 1), 0.0)


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = _languages(shared.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])
    return run


def _select(shared, least: float, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = _languages(shared.value, batch.column(text).to_pylist())
            known = np.array([f != UNDETERMINED for f in found], dtype=bool)
            yield batch.filter(pa.array(known & (scores >= least)))
    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text, a row per input row.

    The score runs from 0 to 1; below ``LEAST_SCORE`` no language claims the
    text.  Null texts and texts without a letter are ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _predict(shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "lang_pred string, score double")


def select(docs: DataFrame, model: LanguageModel, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text some language claims with ``least`` or more.

    The default suits models of three or more languages.  With two, texts in
    other languages score up to about 0.6; with one, the scores do not tell
    them apart.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_select(shared, least, docs.columns.index("text")), docs.schema)


def is_held_out(doc_id: str = "doc_id", folds: int = 5) -> F.Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0
