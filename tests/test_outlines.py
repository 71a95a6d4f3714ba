"""Outlines of merged boundaries against the land that a grid of points finds covered."""

from __future__ import annotations

import random

import numpy as np
import pytest

from geopanel.operators import maps, overlap
from geopanel.operators.outlines import union_outline
from tests.conftest import rows_of


def box(x0, y0, x1, y1, hole=False):
    ring = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return ring[::-1] if hole else ring


def edges(*rings):
    return np.vstack([np.hstack([np.array(r[:-1], float), np.array(r[1:], float)]) for r in rings])


def areas(rings):
    """Signed areas, positive for clockwise rings."""
    return sorted(float(np.sum(r[1:, 0] * r[:-1, 1] - r[:-1, 0] * r[1:, 1]) / 2) for r in rings)


@pytest.mark.parametrize(("rings", "expected"), [
    ([box(0, 0, 1, 1), box(1, 0, 2, 1)], [2]),
    # A neighbour with a vertex in the middle of the common border.
    ([box(0, 0, 1, 1), [(1, 0), (1, 0.5), (1, 1), (2, 1), (2, 0), (1, 0)]], [2]),
    # One boundary within another, alone or touching its border.
    ([box(0, 0, 3, 3), box(1, 1, 2, 2)], [9]),
    ([box(0, 0, 3, 3), box(0, 1, 2, 2)], [9]),
    # A hole of its own stays, until another boundary fills some or all of it.
    ([box(0, 0, 3, 3), box(1, 1, 2, 2, hole=True)], [-1, 9]),
    ([box(0, 0, 3, 3), box(1, 1, 2, 2, hole=True), box(1, 1, 2, 2)], [9]),
    ([box(0, 0, 3, 3), box(1, 1, 2, 2, hole=True), box(1, 1, 1.5, 2)], [-0.5, 9]),
    # Crossing borders, equal boundaries, and land that meets in one point.
    ([box(0, 0, 2, 2), box(1, 1, 3, 3)], [7]),
    ([box(0, 0, 2, 2), box(0, 0, 2, 2)], [4]),
    ([box(0, 0, 1, 1), box(1, 1, 2, 2)], [1, 1]),
])
def test_outlines(rings, expected):
    assert areas(union_outline(edges(*rings))) == pytest.approx(expected)


def test_an_open_boundary_is_an_error():
    with pytest.raises(ValueError, match="open"):
        union_outline(edges(box(0, 0, 1, 1)[:-1]))


def inside(ring, x, y):
    """Whether points lie in a ring, by crossings of a ray to the right."""
    hit = np.zeros(len(x), dtype=bool)
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:], strict=True):
        if ay != by:
            hit ^= ((ay > y) != (by > y)) & (ax + (y - ay) * (bx - ax) / (by - ay) > x)
    return hit


def test_random_shapes_cover_the_same_points():
    rnd, points = random.Random(4), np.random.default_rng(4).uniform(-3, 3, (2, 4000))
    for _ in range(60):
        shapes = []
        for _ in range(rnd.randint(1, 5)):
            # Corners at decreasing angles make a clockwise star around its centre.
            angles = sorted((rnd.uniform(0, 6.283) for _ in range(9)), reverse=True)
            x, y = rnd.uniform(-1, 1), rnd.uniform(-1, 1)
            if max(a - b for a, b in zip(angles, angles[1:] + [angles[0] - 6.2832], strict=True)) > 3:
                continue
            ring = [(x + r * np.cos(a), y + r * np.sin(a))
                    for a, r in zip(angles, [rnd.uniform(0.3, 2) for _ in angles], strict=True)]
            shapes.append([*ring, ring[0]])
        if not shapes:
            continue
        covered = np.any([inside(s, *points) for s in shapes], axis=0)
        odd = np.sum([inside(r.tolist(), *points) for r in union_outline(edges(*shapes))], axis=0) % 2 == 1
        assert (covered == odd).all()


def test_long_boundaries_are_measured_in_bounded_memory():
    turns = np.linspace(0, 2 * np.pi, 20_001)[::-1]
    circle = np.stack([np.cos(turns), np.sin(turns)], axis=1)
    circle[-1] = circle[0]
    a, b = (edges((circle + [x, 0]).tolist()) for x in (0, 1))
    keep = a[:, 1] != a[:, 3]
    common = 2 * np.pi / 3 - 3 ** 0.5 / 2
    assert overlap.common_area(a[keep], b[b[:, 1] != b[:, 3]]) == pytest.approx(common, rel=1e-5)


def test_members_of_any_kind_dissolve_into_their_union(spark):
    def geometry(*rings):
        return [[(float(x), float(y)) for x, y in ring] for ring in rings]

    shapes = spark.createDataFrame(
        [("01", "001", geometry(box(0, 0, 4, 4))), ("01", "003", geometry(box(1, 1, 2, 2))),
         # Beside the first, with its ring the other way round.
         ("01", "005", geometry(box(4, 0, 6, 4, hole=True))), ("01", "007", geometry(box(9, 9, 10, 10))),
         ("01", "009", None)],
        "state string, county string, geometry array<array<struct<x:double,y:double>>>")
    crosswalk = spark.createDataFrame(
        [("01001", "1990", "01001"), ("01003", "1990", "01001"), ("01005", "1991", "01001"),
         ("01007", "1990", "01007"), ("01009", "1990", "01007")], "fips string, year string, new_fips string")
    got = {r["new_fips"]: r for r in maps.dissolve_members(shapes, crosswalk).collect()}
    assert got["01001"]["members"] == ["01001", "01003", "01005"]
    assert areas([np.array([(p.x, p.y) for p in r]) for r in got["01001"]["geometry"]]) == [24]
    assert [len(r) for r in got["01007"]["geometry"]] == [5]
    assert rows_of(maps.dissolve_members(shapes.limit(0), crosswalk)) == []
