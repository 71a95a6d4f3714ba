"""Simplified boundaries against every rule they promise, checked vertex by vertex."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from geopanel.functions import project_geometry
from geopanel.operators.simplify import simplified_boundaries
from tests.conftest import data_dir

SCHEMA = "geo_id string, geometry array<array<struct<x:double,y:double>>>"


def rings_of(df):
    return [(r["geo_id"], None if r["geometry"] is None else
             [[(p["x"], p["y"]) for p in ring] for ring in r["geometry"]]) for r in df.collect()]


def pairs(ring):
    return [tuple(sorted(s)) for s in zip(ring, ring[1:]) if s[0] != s[1]]


def segments(rows):
    return {s for _, g in rows for ring in g or [] for s in pairs(ring)}


def cross(s, t):
    def side(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return side(*s, t[0]) * side(*s, t[1]) < 0 and side(*t, s[0]) * side(*t, s[1]) < 0


def crossing_any(s, others):
    """``others`` as an array; the few near ``s`` are tried one by one."""
    (ax, ay), (bx, by) = s
    near = (np.maximum(others[:, 0], others[:, 2]) >= min(ax, bx)) \
        & (np.minimum(others[:, 0], others[:, 2]) <= max(ax, bx)) \
        & (np.maximum(others[:, 1], others[:, 3]) >= min(ay, by)) \
        & (np.minimum(others[:, 1], others[:, 3]) <= max(ay, by))
    return [((c[0], c[1]), (c[2], c[3])) for c in others[near].tolist()
            if cross(s, ((c[0], c[1]), (c[2], c[3])))]


def away(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    size = dx * dx + dy * dy
    t = max(0, min(1, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / size)) if size else 0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def spans(before, after):
    """For each segment of a thinned ring, the vertices that it replaces."""
    place = {p: i for i, p in enumerate(before[:-1])}
    n = len(place)
    at = [place[p] for p in after]
    steps = [(b - a) % n for a, b in zip(at, at[1:])]
    assert sum(steps) == n, "order, direction or closing differs"
    return [[before[(a + k) % n] for k in range(1, step)] for a, step in zip(at, steps)]


def check_rules(shapes, tolerance=500.0):
    old, new = rings_of(shapes), rings_of(simplified_boundaries(shapes, tolerance))
    flat = rings_of(shapes.select("geo_id", project_geometry("geometry").alias("geometry")))
    metres = {p: m for (_, g), (_, f) in zip(old, flat) for r, q in zip(g or [], f or [])
              for p, m in zip(r, q)}
    degree = defaultdict(set)
    for a, b in segments(old):
        degree[a].add(b)
        degree[b].add(a)
    by_id = dict(new)
    assert sorted(i for i, _ in old) == sorted(i for i, _ in new)
    was, now = segments(old), segments(new)
    lines = np.array([[*a, *b] for a, b in now])
    for s in now - was:
        assert not crossing_any(s, lines)
    gone, uses = set(), defaultdict(list)
    for name, geometry in old:
        if geometry is None:
            assert by_id[name] is None
            continue
        assert len(geometry) == len(by_id[name])
        for before, after in zip(geometry, by_id[name]):
            assert after[0] == after[-1] and len(set(after)) >= 3
            covered = spans(before, after)
            for a, b, dropped in zip(after, after[1:], covered):
                gone.update(dropped)
                assert all(away(metres[p], metres[a], metres[b]) <= tolerance for p in dropped)
            for k, v in enumerate(after[:-1]):
                uses[v].append((after[k - 1 if k else -2], after[k + 1],
                                [*covered[k - 1], v, *covered[k]], len(after) - 1))
    assert not gone & set(uses), "a vertex stays in one ring and goes from another"
    assert all(len(degree[v]) <= 2 for v in gone)
    for v, rings in uses.items():
        if len(degree[v]) > 2 or any(size == 3 for *_, size in rings):
            continue
        a, b, dropped, _ = rings[0]
        assert any(away(metres[p], metres[a], metres[b]) > tolerance for p in dropped) \
            or crossing_any((a, b), lines), f"{v} could still go"
    return sum(len(r) for _, g in old for r in g or []), sum(len(r) for _, g in new for r in g or [])


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_every_rule_holds_on_county_boundaries(spark, size):
    before, after = check_rules(spark.read.parquet(f"{data_dir(size)}/county_shapes.parquet"))
    assert after < before / 2


def wavy(a, b, steps, width, seed):
    """A border from ``a`` to ``b`` that strays up to ``width`` degrees to both sides."""
    rng = random.Random(seed)
    inner = [(a[0] + (b[0] - a[0]) * k / steps + (rng.uniform(-width, width) if a[0] == b[0] else 0),
              a[1] + (b[1] - a[1]) * k / steps + (rng.uniform(-width, width) if a[1] == b[1] else 0))
             for k in range(1, steps)]
    return [a, *inner, b]


def squares(across, steps, width):
    """Invented square units that share wavy borders."""
    def edge(a, b):
        line = wavy(min(a, b), max(a, b), steps, width, hash((min(a, b), max(a, b))))
        return line if a < b else line[::-1]

    out = []
    for i in range(across):
        for j in range(across):
            x, y, d = -100 + i * 0.1, 40 + j * 0.1, 0.1
            c = [(x, y), (x, y + d), (x + d, y + d), (x + d, y)]
            c = [(round(p, 6), round(q, 6)) for p, q in c]
            ring = [p for k in range(4) for p in edge(c[k], c[(k + 1) % 4])[:-1]]
            out.append((f"{i}-{j}", [[*ring, ring[0]]]))
    return out


def as_frame(spark, rows):
    return spark.createDataFrame([(i, g and [[{"x": float(x), "y": float(y)} for x, y in r] for r in g])
                                  for i, g in rows], SCHEMA)


def test_narrow_strips_between_borders_do_not_collapse(spark):
    """A unit far thinner than the allowed error lies along a winding border."""
    wave = [(-100 + k * 0.002, 40 + 0.003 * math.sin(k / 2)) for k in range(60)]
    strip = [(x, y + 0.0004) for x, y in wave]
    above = [*strip, (strip[-1][0], 40.1), (strip[0][0], 40.1), strip[0]]
    below = [*wave, (wave[-1][0], 39.9), (wave[0][0], 39.9), wave[0]]
    island = [(-99.95, 40.0203), (-99.9499, 40.0206), (-99.9495, 40.0201), (-99.95, 40.0203)]
    check_rules(as_frame(spark, [("above", [above[::-1]]), ("below", [below]), ("island", [island])]))


def test_small_units_keep_three_vertices_and_shared_borders(spark):
    """Squares and pairs of units that are smaller than the allowed error."""
    a, b = (-100.0, 40.0), (-99.99, 40.0)
    up, middle, down = (-99.995, 40.001), (-99.995, 40.0002), (-99.995, 39.999)
    lens = [("upper", [[a, up, b, middle, a]]), ("lower", [[a, middle, b, down, a]]), ("none", None)]
    check_rules(as_frame(spark, lens))
    check_rules(as_frame(spark, squares(3, 12, 0.004)), 800.0)


def test_odd_boundaries(spark):
    """Repeated rows and vertices, rings without vertices or area, and an empty table."""
    ring = [(-100.0, 40.0), (-100.0, 40.1), (-100.0, 40.1), (-99.9, 40.1), (-99.9, 40.0), (-100.0, 40.0)]
    point, spike = [(1.0, 1.0)] * 3, [(-90.0, 40.0), (-90.0, 41.0), (-90.0, 40.0)]
    rows = [("a", [ring, [], point]), ("a", [ring, [], point]), ("b", []), ("c", [spike]), (None, [ring])]
    got = rings_of(simplified_boundaries(as_frame(spark, rows)))
    assert len(got) == len(rows)
    for name, geometry in got:
        if name == "a" or name is None:
            assert len(set(geometry[0])) == 4 and len(geometry[0]) == 5
        if name == "a":
            assert geometry[1:] == [[], [(1.0, 1.0)] * 2]
        if name == "b":
            assert geometry == []
        if name == "c":
            assert set(geometry[0]) == set(spike)
    assert simplified_boundaries(as_frame(spark, [])).count() == 0
