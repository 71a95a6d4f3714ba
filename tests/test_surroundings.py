"""Density against neighbours, and exact quantiles, on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geopanel.operators import quantiles, surroundings
from tests.conftest import rows_of

SHAPE = ("version_id string, state string, county string, first_year int, last_year int, "
         "geometry array<array<struct<x:double,y:double>>>")


def square(x, y, side, hole=False):
    ring = [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]
    return [(float(a), float(b)) for a, b in (ring[::-1] if hole else ring)]


def test_a_city_stands_out_from_its_county(spark):
    versions = spark.createDataFrame(
        [("county", "01", "001", 1983, 2009, [square(-95, 40, 1)]),
         ("city", "01", "510", 1990, 2009, [square(-94.6, 40.4, 0.1)]),
         ("beside", "01", "003", 1983, 2009, [square(-94, 40, 1)]),
         # Around the city beside, with a hole for it, and a unit far away.
         ("ring", "01", "005", 1983, 2009, [square(-93, 40, 1), square(-92.6, 40.4, 0.2, hole=True)]),
         ("in hole", "01", "007", 1983, 2009, [square(-92.55, 40.45, 0.1)]),
         ("far", "01", "009", 1983, 2009, [square(-80, 40, 1)]), ("none", "01", "011", 1983, 2009, None)], SHAPE)
    facts = spark.createDataFrame(
        [(f"01{c}", y, emp) for y in ("1989", "1990") for c, emp in (
            ("001", "100"), ("003", "0"), ("005", "40.0"), ("007", "7"), ("009", "9"), ("011", "1"))]
        + [("01510", "1989", "900"), ("01510", "1990", "900"), ("01009", "1991", None)],
        "fips string, year string, emp string")
    got = {(r["year"], r["fips"]): r for r in surroundings.neighbour_density(facts, versions).collect()}
    assert {f for y, f in got if y == "1990"} == {"01001", "01510", "01003", "01005", "01007", "01009"}
    # Before 1990 the city has no boundary, so it has no row and is no neighbour.
    assert ("1989", "01510") not in got and ("1991", "01009") not in got
    assert got["1989", "01001"]["neighbour_density"] == 0 and got["1989", "01001"]["ratio"] is None
    city = got["1990", "01510"]
    assert city["neighbour_density"] == pytest.approx(got["1990", "01001"]["density"])
    assert city["ratio"] == pytest.approx(900, rel=0.01)
    assert max(got.values(), key=lambda r: r["ratio"] or 0)["fips"] == "01510"
    for alone in ("01007", "01009"):
        assert got["1990", alone]["neighbour_density"] is None


def smallest_with_share(pairs, percent):
    total, upto = sum(w for _, w in pairs), 0
    for value, w in sorted(pairs):
        upto += w
        if upto * 100 >= total * percent:
            return value


@pytest.mark.parametrize("sorted_values", [1, 40, 1000])
def test_quantiles_equal_those_of_sorted_rows(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(quantiles, "PARTS", 7)
    monkeypatch.setattr(quantiles, "SORTED_VALUES", sorted_values)
    rnd = random.Random(6)
    groups = {"even": [(rnd.random(), rnd.randint(1, 9)) for _ in range(900)],
              "far apart": [(10.0 ** rnd.uniform(-9, 9), 1) for _ in range(300)],
              "ties": [(float(rnd.randint(-2, 2)), rnd.randint(1, 5)) for _ in range(50)],
              "one": [(3.5, 1)], "heavy": [(1.0, 1), (2.0, 10**15), (3.0, 1)], "exact": [(10., 1), (20., 8), (30., 1)]}
    rows = [(g, v, w) for g, own in groups.items() for v, w in own] \
        + [("one", None, 4), ("one", 1.0, 0), ("one", 1.0, None), ("nothing", None, 1)]
    table = spark.createDataFrame(rows, "g string, v double, w long")
    got = quantiles.exact_quantiles(table, ["g"], "v", "w", [1, 10, 50, 90, 100])
    assert {r["g"]: tuple(r)[1:] for r in got.collect()} == {
        g: (sum(w for _, w in own), *[smallest_with_share(own, p) for p in (1, 10, 50, 90, 100)])
        for g, own in groups.items()}
    assert rows_of(quantiles.exact_quantiles(table.where(F.lit(False)), ["g"], "v", "w", [50])) == []


def test_groups_of_few_values_are_sorted_without_narrowing(spark, monkeypatch):
    table = spark.range(5000).select((F.col("id") % 2).alias("g"), (F.col("id") ** 3).alias("v"), F.lit(1).alias("w"))
    stored, checkpoint = [], type(table).checkpoint
    monkeypatch.setattr(type(table), "checkpoint", lambda df: stored.append(df) or checkpoint(df))
    got = quantiles.exact_quantiles(table, ["g"], "v", "w", [10, 50, 90])
    assert {tuple(r) for r in got.collect()} == {
        (g, 2500, *[float((2 * (25 * p - 1) + g) ** 3) for p in (10, 50, 90)]) for g in (0, 1)}
    # The values and the totals of their groups; narrowing would store each further round.
    assert len(stored) == 2


@pytest.mark.parametrize("sorted_values", [1, 1000])
def test_rows_without_a_key_count_only_if_their_values_are_one(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", sorted_values)
    table = spark.createDataFrame([("a", None, 2.0, 1), ("a", None, 2.0, 3), ("b", None, 2.0, 1), ("b", None, 3.0, 1),
                                   ("b", "x", -0.0, 1), ("b", "x", 0.0, 2), ("b", "x", 5.0, 1)],
                                  "g string, h string, v double, w long")
    got = rows_of(quantiles.exact_quantiles(table, ["g", "h"], "v", "w", [0, 50, 100]))
    assert sorted(got) == [("a", None, 4, 2.0, 2.0, 2.0), ("b", "x", 4, 0.0, 0.0, 5.0)]
