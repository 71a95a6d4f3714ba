"""Natural breaks against a search of all ways to cut the values."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from geopanel.operators import breaks
from geopanel.plans import county
from tests.conftest import data_dir, rows_of


def best_of_all(values, counts, k):
    n = len(values)
    if n <= k:
        return list(range(n))

    def cost(a, b):
        own = [(Fraction(v), c) for v, c in zip(values[a:b], counts[a:b], strict=True)]
        mean = sum(v * c for v, c in own) / sum(c for _, c in own)
        return sum(c * (v - mean) ** 2 for v, c in own)

    cuts = ([*c, n] for c in combinations(range(1, n), k - 1))
    return min((sum(cost(a, b) for a, b in zip([0, *c], c, strict=False)), [b - 1 for b in c]) for c in cuts)[1]


@pytest.mark.parametrize("k", [1, 2, 3, 5])
def test_breaks_equal_the_best_of_all(k):
    rnd = random.Random(k)
    for _ in range(60):
        # Small whole numbers give many equally good cuts.
        values = sorted(rnd.sample(range(12), rnd.randint(1, 9)))
        counts = [rnd.randint(1, 3) for _ in values]
        assert breaks.natural_breaks(np.array(values, float), np.array(counts), k) \
            == best_of_all(values, counts, k)


def test_classes_of_rows(spark):
    rows = spark.createDataFrame([(v,) for v in (1, 1, 2, 9, 10, None)], "size int")
    got = breaks.classify_by_breaks(rows, "size", 2)
    assert sorted(rows_of(got), key=str) == sorted(
        [(1, 0, 1., 2.), (1, 0, 1., 2.), (2, 0, 1., 2.), (9, 1, 9., 10.), (10, 1, 9., 10.), (None,) * 4], key=str)
    assert rows_of(breaks.natural_break_classes(rows.limit(0), "size", 2)) == []


def test_one_legend_for_all_years(spark):
    folder = data_dir("odd")
    rows = county.shared_legend_maps(spark, folder).collect()
    keys = [(r["year"], r["fips"]) for r in rows]
    assert len(keys) == len(set(keys)) and {r["class"] for r in rows} >= set(range(5))
    for r in rows:
        assert r["class"] is None if r["avg_size_estabs"] is None else r["lower"] <= r["avg_size_estabs"] <= r["upper"]
    layer = {r["fips"]: r["avg_size_estabs"] for r in county.filled_map_layer(spark, folder).collect()}
    assert {r["fips"]: r["avg_size_estabs"] for r in rows if r["year"] == "2000"} == layer
    legend = sorted({(r["class"], r["lower"], r["upper"]) for r in rows if r["class"] is not None})
    assert len(legend) == 5 and all(a[2] < b[1] for a, b in zip(legend, legend[1:], strict=False))
