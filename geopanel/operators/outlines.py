"""The outline of land that several boundaries cover together.

Boundaries are cut where they meet or cross, so that their edges only touch at
end points.  Then each edge is asked how many boundaries cover the land on either
side of it.  It belongs to the outline when one side is covered and the other is
not; edges inside the common land drop out, also those of a boundary that lies
within another.

Edges are rows (px, py, qx, qy) in the direction of their ring.  Clockwise rings
enclose land, others cut holes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAIRS_AT_ONCE = 1_000_000
# Meetings this close to an end, in parts of an edge, are at that end.
_AT_END = 1e-9


def _blocks(edges: np.ndarray, others: int) -> Iterator[np.ndarray]:
    """Edge numbers in blocks of neighbouring heights, few enough to meet ``others`` in memory."""
    order = np.argsort(np.minimum(edges[:, 1], edges[:, 3]), kind="stable")
    size = max(1, _PAIRS_AT_ONCE // max(1, others))
    for start in range(0, len(order), size):
        yield order[start:start + size]


def crossings(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the edges of ``a`` and ``b`` that cross inside both, and the crossing points."""
    found = [(np.empty(0, int), np.empty(0, int), np.empty((0, 2)))]
    low, high = np.minimum(b[:, 1], b[:, 3]), np.maximum(b[:, 1], b[:, 3])
    for own in _blocks(a, len(b)):
        e = a[own]
        near = np.flatnonzero((high >= min(e[:, 1].min(), e[:, 3].min()))
                              & (low <= max(e[:, 1].max(), e[:, 3].max())))
        p, r = e[:, None, :2], (e[:, 2:] - e[:, :2])[:, None]
        q, s = b[None, near, :2], (b[near, 2:] - b[near, :2])[None]
        turn = r[..., 0] * s[..., 1] - r[..., 1] * s[..., 0]
        gap = q - p
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (gap[..., 0] * s[..., 1] - gap[..., 1] * s[..., 0]) / turn
            u = (gap[..., 0] * r[..., 1] - gap[..., 1] * r[..., 0]) / turn
        i, j = np.nonzero((turn != 0) & (t > _AT_END) & (t < 1 - _AT_END)
                          & (u > _AT_END) & (u < 1 - _AT_END))
        found.append((own[i], near[j], p[i, 0] + t[i, j, None] * r[i, 0]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _vertices_on_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edge numbers and the vertices of other edges that lie on them."""
    points = np.unique(np.concatenate([edges[:, :2], edges[:, 2:]]), axis=0)
    points = points[np.argsort(points[:, 1], kind="stable")]
    found = [(np.empty(0, int), np.empty((0, 2)))]
    for own in _blocks(edges, len(points)):
        e = edges[own]
        first = np.searchsorted(points[:, 1], min(e[:, 1].min(), e[:, 3].min()))
        last = np.searchsorted(points[:, 1], max(e[:, 1].max(), e[:, 3].max()), side="right")
        along = e[:, 2:] - e[:, :2]
        length = (along ** 2).sum(axis=1)[:, None]
        away = points[None, first:last] - e[:, None, :2]
        t = (away * along[:, None]).sum(axis=2) / length
        off = np.abs(away[..., 0] * along[:, None, 1] - away[..., 1] * along[:, None, 0])
        i, j = np.nonzero((t > 0) & (t < 1) & (off <= _AT_END * length))
        found.append((own[i], points[first + j]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _cut(edges: np.ndarray, counts: np.ndarray, at: np.ndarray,
         points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts edges at points on them; pieces in opposite directions cancel."""
    n = np.arange(len(edges))
    owner = np.concatenate([n, n, at])
    stops = np.concatenate([edges[:, :2], edges[:, 2:], points])
    along = ((stops - edges[owner, :2]) * (edges[owner, 2:] - edges[owner, :2])).sum(axis=1)
    order = np.lexsort((along, owner))
    owner, stops = owner[order], stops[order]
    piece = (owner[1:] == owner[:-1]) & (stops[1:] != stops[:-1]).any(axis=1)
    pieces, times = np.hstack([stops[:-1], stops[1:]])[piece], counts[owner[:-1][piece]]
    back = (pieces[:, 0] > pieces[:, 2]) | ((pieces[:, 0] == pieces[:, 2]) & (pieces[:, 1] > pieces[:, 3]))
    pieces[back] = pieces[back][:, [2, 3, 0, 1]]
    different, number = np.unique(pieces, axis=0, return_inverse=True)
    total = np.zeros(len(different), dtype=np.int64)
    np.add.at(total, number.reshape(-1), np.where(back, -times, times))
    return different[total != 0], total[total != 0]


def _slanted(edges: np.ndarray) -> np.ndarray:
    """The edges in a plane slanted so that none of them is level."""
    slant = 0.7310585786300049
    while True:
        out = edges.copy()
        out[:, 1] += slant * edges[:, 0]
        out[:, 3] += slant * edges[:, 2]
        if (out[:, 1] != out[:, 3]).all():
            return out
        slant *= 1.1


def _covered_sides(edges: np.ndarray, up: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many boundaries cover the land to the left and right of each (slanted) edge.

    ``up`` counts how often an edge is passed upwards, less the times downwards.
    Coming from the far left, each such edge leads into one more boundary.
    """
    low, high = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    slope = (edges[:, 2] - edges[:, 0]) / (edges[:, 3] - edges[:, 1])
    x, y = (edges[:, 0] + edges[:, 2]) / 2, (edges[:, 1] + edges[:, 3]) / 2
    left = np.zeros(len(edges), dtype=np.int64)
    for own in _blocks(np.stack([x, y, x, y], axis=1), len(edges)):
        near = np.flatnonzero((low <= y[own].max()) & (high > y[own].min()))
        height = y[own][:, None]
        passed = edges[near, 0] + (height - edges[near, 1]) * slope[near] < x[own][:, None]
        spans = (low[near] <= height) & (high[near] > height) & (near != own[:, None])
        left[own] = (passed & spans) @ up[near]
    return left, left + up


def _chain(edges: np.ndarray) -> list[np.ndarray]:
    """Closed rings from directed edges; a ring never passes a point twice."""
    after: dict[tuple[float, float], list[tuple[float, float]]] = {}
    for px, py, qx, qy in edges.tolist():
        after.setdefault((px, py), []).append((qx, qy))
    rings = []
    for start in after:
        path, place = [start], {start: 0}
        while len(path) > 1 or after[start]:
            ways = after.get(path[-1])
            if not ways:
                raise ValueError(f"the outline is open at {path[-1]}")
            point = ways.pop()
            if point not in place:
                place[point] = len(path)
                path.append(point)
                continue
            k = place[point]
            rings.append(np.array([*path[k:], point]))
            for passed in path[k + 1:]:
                del place[passed]
            del path[k + 1:]
    return rings


def union_outline(edges: np.ndarray, counts: np.ndarray | None = None) -> list[np.ndarray]:
    """Rings around all land that the boundaries cover, clockwise, and around its holes.

    ``counts`` says how many boundaries have an edge in this direction, less those
    that have it in the other.  A hole stays where a boundary cuts one and no other
    boundary covers it.  Raises an error when the boundaries don't close.
    """
    counts = np.ones(len(edges), dtype=np.int64) if counts is None else counts
    moves = (edges[:, :2] != edges[:, 2:]).any(axis=1)
    edges, counts = edges[moves], counts[moves]
    edges, counts = _cut(edges, counts, *_vertices_on_edges(edges))
    i, j, points = crossings(edges, edges)
    # Each crossing is found from both edges; both are cut at the same point.
    once = i < j
    edges, counts = _cut(edges, counts, np.concatenate([i[once], j[once]]),
                         np.concatenate([points[once]] * 2))
    if not len(edges):
        return []
    slanted = _slanted(edges)
    rises = slanted[:, 3] > slanted[:, 1]
    left, right = _covered_sides(slanted, np.where(rises, counts, -counts))
    outer = (left > 0) != (right > 0)
    # Clockwise: upwards with the land to the right, downwards with it to the left.
    turned = rises != (right > 0)
    edges[turned] = edges[turned][:, [2, 3, 0, 1]]
    return _chain(edges[outer])
