"""Steps in yearly series, and moves of land matched between neighbours.  All series are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from geopanel.operators import shifts
from tests.conftest import rows_of

YEARS = range(1983, 2010)


def test_steps_equal_least_squares():
    rnd = np.random.default_rng(3)
    logs = rnd.normal(9, 0.02, (4, 12))
    logs[1, 5:] += 0.2
    steps, errors, gains = shifts.step_fits(logs)
    t = np.arange(12)
    for row in range(4):
        for k, start in enumerate(range(3, 10)):
            design = np.stack([np.ones(12), t, t >= start], axis=1).astype(float)
            beta, rest, *_ = np.linalg.lstsq(design, logs[row], rcond=None)
            line_rest = np.linalg.lstsq(design[:, :2], logs[row], rcond=None)[1]
            error = np.sqrt(rest[0] / 9 * np.linalg.inv(design.T @ design)[2, 2])
            assert steps[row, k] == pytest.approx(beta[2]) and errors[row, k] == pytest.approx(error)
            assert gains[row, k] == pytest.approx(np.log(line_rest[0] / rest[0]))
    assert gains[1].argmax() + 3 == 5


def a_row_of_units(n, moves):
    """Series of units in a row, with a tenth of some going to the next one."""
    rnd = random.Random(8)
    people = {k: [10_000 * 1.01 ** y * (1 + rnd.gauss(0, 0.01)) for y in range(27)]
              for k in range(n)}
    for k, since in moves.items():
        for y in range(since - 1983, 27):
            people[k], people[k + 1] = list(people[k]), list(people[k + 1])
            part = people[k][y] / 10
            people[k][y] -= part
            people[k + 1][y] += part
    return [(f"{k:05d}", 1983 + y, int(v)) for k, own in people.items() for y, v in enumerate(own)]


def test_planted_moves_are_found(spark):
    rnd, n = random.Random(1), 400
    moves = {k: rnd.randint(1988, 2003) for k in range(0, n - 1, 5)}
    rows = a_row_of_units(n, moves)
    series = spark.createDataFrame(rows + rows[:50], "fips string, year int, population long")
    borders = spark.createDataFrame([(f"{k:05d}", f"{k + 1:05d}") for k in range(n - 1)], "a string, b string")
    matches = shifts.matched_steps(shifts.level_steps(series, YEARS), borders).checkpoint()
    found = {r["from_fips"]: r for r in matches.where("rises").collect()}
    right = [k for k, year in moves.items() if (r := found.get(f"{k:05d}"))
             and r["to_fips"] == f"{k + 1:05d}" and abs(r["year"] - year) <= 1]
    assert len(right) >= 0.9 * len(moves) and len(found) - len(right) <= 0.1 * len(found)
    rate = shifts.false_alarm_rate(matches).first()
    assert rate["found"] == len(found) and rate["false_alarm_rate"] <= 0.1


def test_series_with_gaps_or_without_noise(spark):
    rows = [("gap", y, 100) for y in YEARS if y != 1990] + [("nil", y, 0 if y == 1990 else 5) for y in YEARS] \
        + [("flat", y, 100) for y in YEARS] + [("drop", y, 100 if y < 1995 else 50) for y in YEARS] \
        + [("none", 1990, None)]
    series = spark.createDataFrame(rows, "fips string, year int, population long")
    steps = shifts.level_steps(series, YEARS)
    assert {r["fips"] for r in steps.collect()} == {"drop"}
    clearest = max(steps.collect(), key=lambda r: r["gain"])
    assert (clearest["year"], round(clearest["moved"])) == (1995, -50)
    nothing = shifts.matched_steps(steps, spark.createDataFrame([("drop", "flat")], "a string, b string"))
    assert rows_of(shifts.false_alarm_rate(nothing)) == [(0, 0, None)]
    assert rows_of(shifts.level_steps(series.limit(0), YEARS)) == []
