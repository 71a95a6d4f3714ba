"""Text quality as an ordinal regression on graded ratings.

A text's grade is the number of checks a rater passed it on.  One weight per
hashed text feature, shared by all grades, gives a text's standing; ordered
thresholds on it give the probability of each grade (a cumulative-link model).
From these follow the expected grade and the probability of the top grade, by
which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm import hashing
from geopanel.llm.sampling import sample_per_label
from geopanel.session import ship_package

SLOT_BITS = 18
LEAST_PROBABILITY = 0.5
# Slots from here on hold measures of form instead of words.
_FORM = 1 << SLOT_BITS
_FORM_STEPS = 8
N_SLOTS = _FORM + 5 * _FORM_STEPS

_KINDS = np.full(256, 3, dtype=np.uint8)  # other signs
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0    # white space
_KINDS[ord("0"):ord("9") + 1] = 1
_KINDS[ord("a"):ord("z") + 1] = 1
_KINDS[ord("A"):ord("Z") + 1] = 2
_KINDS[0x80:] = 1
_ONLY_WORDS = np.where((_KINDS == 1) | (_KINDS == 2), np.arange(256), 0x20).astype(np.uint8)
_ONLY_SIGNS = np.where(_KINDS == 3, np.arange(256), 0x20).astype(np.uint8)


def _slots(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Distinct slots of hashed words."""
    return np.unique(hashing.mix(hashes + np.uint64(salt)) >> np.uint64(64 - SLOT_BITS)) \
        .astype(np.int64)


def features(data: np.ndarray) -> np.ndarray:
    """Slots that a text's UTF-8 bytes switch on.

    These are its distinct words (lower case, without signs) and their first
    four and five bytes, which inflected forms share, its distinct runs of signs, and five measures of form in eight steps each: the shares of
    capitals, of signs and of white space, words per distinct word, and length.
    """
    if not len(data):
        return np.array([_FORM + 4 * _FORM_STEPS], dtype=np.int64)
    plain = hashing.lower_ascii(_ONLY_WORDS[data])
    starts, ends = hashing.word_bounds(plain)
    hashes = hashing.word_hashes(plain, starts, ends)
    words = _slots(hashes, 0)
    openings = [_slots(hashing.word_hashes(plain, starts[long], starts[long] + n), n)
                for n in (4, 5) for long in [ends - starts > n]]
    marks = _ONLY_SIGNS[data]
    signs = _slots(hashing.word_hashes(marks, *hashing.word_bounds(marks)), 1)
    share = np.bincount(_KINDS[data], minlength=4) / len(data)
    measures = (4 * share[2], 4 * share[3], 2 * share[0],
                1 - len(words) / max(len(hashes), 1), np.log2(len(data)) / 20)
    steps = [min(_FORM_STEPS - 1, int(_FORM_STEPS * m)) for m in measures]
    form = [_FORM + k * _FORM_STEPS + s for k, s in enumerate(steps)]
    return np.concatenate([words, *openings, signs, np.array(form, dtype=np.int64)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class QualityModel:
    """Shared weights per slot and ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, slots: np.ndarray) -> np.ndarray:
        """Probability that the grade is above each threshold, from low to high."""
        return _sigmoid(self.weights[slots].sum() - self.thresholds)


def fit(texts: list[np.ndarray], grades: np.ndarray, n_grades: int, penalty: float = 0.005,
        rounds: int = 300, rate: float = 0.1, least_deviation: float = 5.0) -> QualityModel:
    """Maximum likelihood with a ridge penalty, by gradient steps scaled per weight (Adam).

    Only slots that tell something about the grade get a weight: the mean grade
    of the texts that have them must lie ``least_deviation`` standard errors
    from the overall mean.  The many neutral words of a long text then add no
    noise.  Every grade weighs the same in total.
    """
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    slots, slot, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    spread = max(float(grades.std()), 1e-9)
    means = np.bincount(slot, weights=grades[text]) / count
    telling = np.abs(means - grades.mean()) * np.sqrt(count) >= least_deviation * spread
    text, slot = text[telling[slot]], (np.cumsum(telling) - 1)[slot[telling[slot]]]
    slots = slots[telling]
    weight_of_text = (len(texts) / n_grades / np.maximum(np.bincount(grades, minlength=n_grades), 1)
                      )[grades]
    w = np.zeros(len(slots))
    # The first threshold, then logarithms of the steps to the next ones.
    t = np.zeros(n_grades - 1)
    t[0] = -1.0
    state = [np.zeros(len(slots) + len(t)) for _ in range(2)]
    for k in range(1, rounds + 1):
        thresholds = np.cumsum(np.concatenate([t[:1], np.exp(t[1:])]))
        standing = np.bincount(text, weights=w[slot], minlength=len(texts))
        up = _sigmoid(standing[:, None] - thresholds)
        edges = np.hstack([np.ones((len(texts), 1)), up, np.zeros((len(texts), 1))])
        rows = np.arange(len(texts))
        chance = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-12)
        slope = edges * (1 - edges)
        # Derivatives of minus the log-likelihood.
        by_standing = -(slope[rows, grades] - slope[rows, grades + 1]) / chance * weight_of_text
        by_threshold = np.zeros((len(texts), n_grades + 1))
        by_threshold[rows, grades] += slope[rows, grades] / chance * weight_of_text
        by_threshold[rows, grades + 1] -= slope[rows, grades + 1] / chance * weight_of_text
        g = by_threshold[:, 1:-1].sum(axis=0)
        g_t = np.cumsum(g[::-1])[::-1] * np.concatenate([[1.0], np.exp(t[1:])])
        g_w = np.bincount(slot, weights=by_standing[text], minlength=len(slots)) \
            + penalty * len(texts) / 100 * w
        gradient = np.concatenate([g_w, g_t])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient ** 2
        step = rate * (state[0] / (1 - 0.9 ** k)) / (np.sqrt(state[1] / (1 - 0.99 ** k)) + 1e-8)
        w -= step[:len(w)]
        t -= step[len(w):]
    weights = np.zeros(N_SLOTS, dtype=np.float32)
    weights[slots] = w
    return QualityModel(weights, np.cumsum(np.concatenate([t[:1], np.exp(t[1:])])))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(d).astype(np.int32).tobytes() for d in hashing.byte_views(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())],
                                         ["grade", "slots"])


def train(docs: DataFrame, ratings: DataFrame, top_grade: int,
          per_grade: int = 3000) -> QualityModel:
    """Fits a model on about ``per_grade`` texts of each grade.

    ``docs`` has ``doc_id`` and ``text``; ``ratings`` has ``doc_id`` and
    ``grade`` from 0 to ``top_grade``.  Nulls on either side are left out.  The
    sampled ids are few, whatever the size of the tables, and are sent to the
    documents instead of moving texts.
    Without ratings every weight is 0 and each grade is as likely as before.
    """
    ship_package(docs.sparkSession)
    rated = sample_per_label(ratings.where("doc_id is not null and grade is not null")
                             .select("doc_id", F.col("grade").cast("int")), "doc_id", "grade",
                             per_grade)
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string")) \
        .join(F.broadcast(rated), "doc_id").select("grade", "text") \
        .mapInArrow(_feature_rows, "grade int, slots binary").collect()
    if not rows:
        return QualityModel(np.zeros(N_SLOTS, np.float32), np.zeros(top_grade))
    rows.sort(key=lambda r: (r["grade"], bytes(r["slots"])))
    return fit([np.frombuffer(r["slots"], np.int32) for r in rows],
               np.array([r["grade"] for r in rows]), top_grade + 1)


def _above(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """A row per text: the probability that its grade is above each threshold."""
    nothing = np.empty(0, np.uint8)
    rows = [model.above(features(d if d is not None else nothing)) for d in hashing.byte_views(texts)]
    return np.array(rows).reshape(len(texts), -1)


def _grade(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = _above(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                ["doc_id", "expected_grade", "top_probability"])
    return run


def _select(shared, least: float, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = _above(shared.value, batch.column(text))
            yield batch.filter(pa.array(above[:, -1] >= least))
    return run


def grade(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``top_probability``, a row per input row.

    The last is the probability of the top grade.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _grade(shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "expected_grade double, top_probability double")


def select(docs: DataFrame, model: QualityModel, least: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows of ``docs``, unchanged, whose top-grade probability is at least ``least``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_select(shared, least, docs.columns.index("text")), docs.schema)


def checks_passed(labels: DataFrame) -> DataFrame:
    """Grades from 0 to 2: one for good quality, one for not being toxic.

    Rows with either mark missing have no grade.
    """
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))
