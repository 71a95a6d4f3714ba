"""Periodic runs: stretches of text that repeat the same few words over and over.

The dictionary of basic factors names every stretch of one, two, four, ... words,
so that equal stretches have equal names; a name comes from the names of the two
halves.  For each length, the next occurrence of every stretch within twice that
length is looked up.  Neighbouring stretches whose next occurrence is equally far
away form arithmetic progressions, and their step is a proposed period.  Joined
up, they extend to the whole run; runs seen at more than one length count once.

A stretch that does not occur again is never named again, so ordinary prose is
done after a few lengths.  Words are compared as they are, not by hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm import hashing
from geopanel.session import ship_package

LEAST_REPEATS = 4
LEAST_WORDS = 6
_WORDS_AT_ONCE = 500_000


def _progressions(at: np.ndarray, step: np.ndarray, size: int) -> np.ndarray:
    """Rows (start, length, period) of neighbouring positions with one step."""
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(step) != 0))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(at) - 1)
    period = step[first]
    return np.stack([at[first], at[last] - at[first] + size + period, period], axis=1)


def find_runs(names: np.ndarray, least_repeats: int = LEAST_REPEATS,
              least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start, then period.

    A run keeps its smallest period over at least ``least_repeats`` periods and
    ``least_words`` words, and no neighbouring word extends it.  Fewer than
    three repeats are refused: a shorter run need not show in the steps.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than three repeats are not found reliably")
    n = len(names)
    found = [np.empty((0, 3), dtype=np.int64)]
    name_at = np.full(n + 1, -1, dtype=np.int64)
    at, names, size = np.arange(n), np.asarray(names, dtype=np.int64), 1
    while len(at) > 1:
        order = np.argsort(names, kind="stable")
        places, again = at[order], np.zeros(len(at) + 1, dtype=bool)
        again[1:-1] = np.diff(names[order]) == 0
        step = np.diff(places)
        near = again[1:-1] & (step <= 2 * size)
        if near.any():
            by_place = np.argsort(places[:-1][near])
            runs = _progressions(places[:-1][near][by_place], step[near][by_place], size)
            found.append(runs[runs[:, 1] >= np.maximum(least_words, least_repeats * runs[:, 2])])
        # Stretches that occur once cannot be part of a longer one that occurs twice.
        repeated = again[1:] | again[:-1]
        numbers = np.cumsum(~again[:-1])[repeated]
        places = places[repeated]
        name_at[places] = numbers
        follows = name_at[np.minimum(places + size, n)]
        whole = follows >= 0
        name_at[places] = -1
        at, names = places[whole], numbers[whole] * (n + 1) + follows[whole]
        in_text = np.argsort(at)
        at, names, size = at[in_text], names[in_text], 2 * size
    return _longest(np.concatenate(found), n)


def _longest(runs: np.ndarray, n: int) -> np.ndarray:
    """Drops what lies inside a longer run of the same period."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    end = runs[:, 0] + runs[:, 1] + np.cumsum(np.append(0, np.diff(runs[:, 2]) > 0)) * (n + 1)
    runs = runs[np.append(True, end[1:] > np.maximum.accumulate(end)[:-1])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(words: list[bytes], first: int) -> np.ndarray:
    """Equal words get equal numbers, from ``first`` on."""
    number = {w: i for i, w in enumerate(dict.fromkeys(words), first)}
    return np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))


def _runs_of_texts(texts: Iterator[np.ndarray | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and runs of every text.  Short texts are searched together: no word number
    occurs in two texts, so no stretch across their border occurs again."""
    waiting: list[list[bytes]] = []
    names: list[np.ndarray] = []
    total = 0

    def search() -> Iterator[tuple[list[bytes], np.ndarray]]:
        runs = find_runs(np.concatenate(names))
        starts = np.cumsum([0, *map(len, names)])
        cuts = np.searchsorted(runs[:, 0], starts)
        for k, words in enumerate(waiting):
            own = runs[cuts[k]:cuts[k + 1]]
            yield words, own - [starts[k], 0, 0]

    for data in texts:
        words = [] if data is None else data.tobytes().split()
        waiting.append(words)
        names.append(_numbered(words, total))
        total += len(words)
        if total >= _WORDS_AT_ONCE:
            yield from search()
            waiting, names, total = [], [], 0
    if waiting:
        yield from search()


def _kept(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, every run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [own for _, own in _runs_of_texts(hashing.byte_views(batch.column(1)))]
        row = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        flat = np.concatenate([np.empty((0, 3), dtype=np.int64), *runs])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), *[pa.array(c) for c in flat.T]],
            ["doc_id", "start", "length", "period"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every periodic run: ``doc_id``, ``start`` (word number from 0), ``length`` and ``period``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of characters other than space and the ASCII controls 0x09-0x0D.  Null
    texts and texts of fewer than six words have none.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _list_runs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "start long, length long, period long")


def _collapse(text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(text)
            new = [_kept(words, runs).decode() if len(runs) else None
                   for words, runs in _runs_of_texts(hashing.byte_views(old))]
            texts = pa.array([o.as_py() if n is None else n for o, n in zip(old, new, strict=True)],
                             old.type)
            yield pa.RecordBatch.from_arrays(
                [texts if k == text else c for k, c in enumerate(batch.columns)],
                schema=batch.schema)
    return run


def without_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with every periodic run cut down to its first period.

    Texts that have runs come back with single spaces between words; all other
    texts and columns stay as they are.
    """
    ship_package(docs.sparkSession)
    return docs.mapInArrow(_collapse(docs.columns.index("text")), docs.schema)


def _strongest(runs: np.ndarray) -> tuple[int | None, ...]:
    """Start, length, period and thousandths of periods of the run with most repeats."""
    if not len(runs):
        return None, None, None, None
    ratio = runs[:, 1] / runs[:, 2]
    # Division is monotonic, so only runs with the greatest rounded ratio can be the best.
    best = min(runs[ratio == ratio.max()].tolist(), key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
    return *best, 1000 * best[1] // best[2]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_runs", "start", "length", "period", "exponent_milli"]
    for batch in batches:
        rows, listed, kept = [], [], []
        for words, runs in _runs_of_texts(hashing.byte_views(batch.column(1))):
            rows.append((len(runs), *_strongest(runs)))
            lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs.tolist())
            listed.append(hashlib.sha256(lines.encode()).hexdigest())
            kept.append(hashlib.sha256(_kept(words, runs)).hexdigest())
        numbers = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or \
            [pa.array([], pa.int64())] * len(names)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *numbers, pa.array(listed, pa.string()), pa.array(kept, pa.string())],
            ["doc_id", *names, "runs_sha256", "collapsed_sha256"])


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with most repeats, and digests.

    Of runs with equally many repeats the first counts, then the one of the
    shortest period; a text without runs has nulls there.  ``runs_sha256``
    covers a line ``start,length,period`` for every run and
    ``collapsed_sha256`` the words that :func:`without_repetition` keeps,
    joined by one space.  Null and empty texts have no runs and no words.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_runs long, start long, "
        "length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string")
