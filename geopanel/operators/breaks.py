"""Natural breaks: map classes whose values lie as close together as possible.

Of all ways to cut the sorted values into k classes, the one with the least squared
distance of values from their class mean is found by dynamic programming: the best
cut of the first i values into j classes extends a best cut of fewer values into j - 1.
It works on the counts of distinct values, of which rounded measures have few however
many rows there are.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.session import ship_package

# Costs this close may be equal; they are compared as fractions.
_NEAR = 1e-9


def natural_breaks(values: np.ndarray, counts: np.ndarray, k: int) -> list[int]:
    """Where each class ends: the place of its greatest value in the sorted ``values``.

    Of equally good cuts the one with the smaller limit in the lowest class in which they
    differ is taken.  With no more than ``k`` values each is a class of its own.
    """
    n = len(values)
    if n <= k:
        return list(range(n))
    # Values are moved to around 0, where their squares lose least.
    moved = np.asarray(values, dtype=float) - float(np.average(values, weights=counts))
    weight, total, square = (np.concatenate([[0.0], np.cumsum(counts * moved ** p)]) for p in (0, 1, 2))
    whole = [Fraction(v) for v in values.tolist()]
    sums = [[Fraction(0)] for _ in range(3)]
    for v, c in zip(whole, counts.tolist(), strict=True):
        for p in range(3):
            sums[p].append(sums[p][-1] + c * v ** p)

    def exact(a: int, b: int) -> Fraction:
        w, s, q = (x[b] - x[a] for x in sums)
        return q - s * s / w

    def near(a: np.ndarray, b: int) -> np.ndarray:
        return square[b] - square[a] - (total[b] - total[a]) ** 2 / (weight[b] - weight[a])

    # best[i]: cost and class ends of the first i values.
    best = {i: (exact(0, i), (i - 1,)) for i in range(1, n + 1)}
    for j in range(2, k + 1):
        cost = np.array([float(best[i][0]) if i in best else np.inf for i in range(n)])
        longer = {}
        for i in range(j, n + 1) if j < k else [n]:
            cuts = np.arange(j - 1, i)
            costs = cost[cuts] + near(cuts, i)
            likely = cuts[costs <= costs.min() + _NEAR * max(square[n], 1e-300)]
            longer[i] = min((best[m][0] + exact(m, i), (*best[m][1], i - 1)) for m in likely.tolist())
        best = longer
    return list(best[n][1])


def _classes(value: str, k: int):
    def run(pdf):
        import pandas as pd

        pdf = pdf.sort_values(value)
        values = pdf[value].to_numpy()
        ends = natural_breaks(values, pdf["n"].to_numpy(), k)
        starts = [0, *[e + 1 for e in ends[:-1]]]
        return pd.DataFrame({"class": np.arange(len(ends), dtype=np.int32), "lower": values[starts],
                             "upper": values[ends]})
    return run


def natural_break_classes(rows: DataFrame, value: str, k: int) -> DataFrame:
    """The legend of ``rows``: ``class`` (from 0), ``lower`` and ``upper`` value of each class.

    Every row counts once; nulls don't count.  Only the counts of distinct values meet in
    one task.
    """
    ship_package(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias(value)) \
        .agg(F.count("*").alias("n"))
    return counts.groupBy(F.lit("all")).applyInPandas(_classes(value, k),
                                                 "class int, lower double, upper double")


def classify_by_breaks(rows: DataFrame, value: str, k: int) -> DataFrame:
    """``rows`` with the ``class`` of each value and that class's ``lower`` and ``upper`` value."""
    legend = natural_break_classes(rows, value, k)
    # The legend has at most k rows, whatever the data.
    inside = F.col(value).cast("double").between(F.col("lower"), F.col("upper"))
    return rows.join(F.broadcast(legend), inside, "left")
