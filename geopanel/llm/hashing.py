"""Word and window hashes of UTF-8 text, vectorised with numpy.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D.
All hashes are 64-bit and depend only on the text, so equal word sequences
hash alike on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers of the mixing steps (the 64-bit golden ratio and the two
# constants of the splitmix64 finaliser).
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_SEGMENT = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 16)
        base = int(_GOLDEN)
        inverse = pow(base, -1, 1 << 64)
        steps = np.full(size, base, dtype=np.uint64)
        back = np.full(size, inverse, dtype=np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of every word."""
    outside = np.ones(len(data) + 2, dtype=bool)
    outside[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    return edges[0::2], edges[1::2]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; differences of them give the hash of any byte range."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``starts:ends`` from :func:`prefix_sums`."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word; long texts are worked through in segments of whole words."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _SEGMENT, side="right")))
        sums = prefix_sums(data[first:ends[j - 1]])
        out[i:j] = range_hashes(sums, starts[i:j] - first, ends[i:j] - first)
        i = j
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, by doubling the run length."""
    n = len(words)
    if size < 1 or n < size:
        return np.empty(0, dtype=np.uint64)
    done, done_size = None, 0
    part, part_size = words, 1
    left = size
    while True:
        if left & 1:
            if done is None:
                done, done_size = part, part_size
            else:
                done = _join(done, done_size, part, part_size, n)
                done_size += part_size
        left >>= 1
        if not left:
            return done
        part = _join(part, part_size, part, part_size, n)
        part_size *= 2


def _join(a: np.ndarray, a_size: int, b: np.ndarray, b_size: int, n: int) -> np.ndarray:
    m = n - a_size - b_size + 1
    if m <= 0:
        return np.empty(0, dtype=np.uint64)
    return mix(a[:m] * _GOLDEN + b[a_size:a_size + m])


def byte_views(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The UTF-8 bytes of each value of an Arrow text column, without copying; None for null."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + n + 1].tolist()
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else \
        np.empty(0, dtype=np.uint8)
    valid = column.is_valid().to_pylist() if column.null_count else None
    for k in range(n):
        yield None if valid is not None and not valid[k] else raw[bounds[k]:bounds[k + 1]]
