"""Hashes of all windows of LENGTH bytes in a text, and anchors that equal windows share.

Every window is assigned to the least of its GRAM-byte hashes. Equal windows hold the
same bytes, so they are assigned to equal grams at equal places: to compare all
windows of a corpus, it is enough to bring together texts around equal grams, of
which there is one for every 70 bytes or so.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LENGTH = 200
GRAM = 64
SEGMENT = 1 << 20  # windows handled at once
PLACE_BITS = np.uint64(21)

_random = np.random.Generator(np.random.PCG64(3))
BYTE_VALUES = _random.integers(0, 1 << 64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(SEGMENT + LENGTH, BASE, np.uint64)])
INVERSES = np.multiply.accumulate(np.r_[np.uint64(1), np.full(SEGMENT + LENGTH, pow(BASE, -1, 1 << 64), np.uint64)])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``between`` gets the hash of any part of ``data``."""
    return np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * POWERS[: len(data)])]


def between(total: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((total[end] - total[begin]) * INVERSES[begin])


def window_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every window of at most SEGMENT windows."""
    begin = np.arange(max(0, len(data) - LENGTH + 1))
    return between(sums(data), begin, begin + LENGTH)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:])


@dataclass(frozen=True)
class Anchors:
    """Per anchor: its gram's hash, the first and number of windows assigned to it, and the hash of their bytes."""

    gram: np.ndarray
    first: np.ndarray
    count: np.ndarray
    context: np.ndarray


def anchors(data: np.ndarray) -> Anchors:
    """The anchors of a text in order; none if it is shorter than a window."""
    parts = []
    for start in range(0, len(data) - LENGTH + 1, SEGMENT):
        part = data[start : start + SEGMENT + LENGTH - 1]
        total = sums(part)
        begin = np.arange(len(part) - GRAM + 1)
        grams = between(total, begin, begin + GRAM)
        placed = grams >> PLACE_BITS << PLACE_BITS | begin.astype(np.uint64)
        place = least_of(placed, LENGTH - GRAM + 1) & np.uint64((1 << int(PLACE_BITS)) - 1)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.diff(np.r_[first, len(place)])
        at = place[first].astype(np.int64)
        context = between(total, first, first + count + LENGTH - 1) + (at - first).astype(np.uint64)
        parts.append((grams[at], first + start, count, mixed(context)))
    if not parts:
        return Anchors(*[np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.uint64)])
    return Anchors(*[np.concatenate(x) for x in zip(*parts, strict=True)])
