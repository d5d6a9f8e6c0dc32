"""Word shingles of texts as 64-bit hashes, worked out for many texts at once.

Letters A to Z count as lower case. Words are runs of characters other than ASCII
white space. A text's set holds its distinct runs of five words; a shorter text has
one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WIDTH = 5
SEGMENT = 1 << 20  # bytes hashed at once; cut at white space

_random = np.random.Generator(np.random.PCG64(7))
BYTE_VALUES = _random.integers(0, 1 << 64, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_WEIGHTS = _random.integers(0, 1 << 64, 4093, np.uint64) | np.uint64(1)
WORD_WEIGHTS = _random.integers(0, 1 << 64, WIDTH, np.uint64) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of hashes over the whole word."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word."""
    data = np.frombuffer(raw, np.uint8)
    hashes, begins = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at = 0
    while at < len(data):
        end = at + SEGMENT
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        part = data[at:end]
        inside = ~SPACE[part]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(starts):
            # Place of each byte in its word; bytes before the first word don't count.
            order = np.arange(len(part)) - np.repeat(
                np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(part)])))
            )
            values = BYTE_VALUES[part] * BYTE_WEIGHTS[order % len(BYTE_WEIGHTS)] * inside
            hashes.append(mixed(np.add.reduceat(values, starts)))
            begins.append(starts + at)
        at = end
    return np.concatenate(hashes), np.concatenate(begins)


def shingle_sets(texts: Iterable[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    raw = [(t or "").encode() for t in texts]
    words, begins = word_hashes(b"\n".join(raw))
    ends = np.cumsum([len(r) + 1 for r in raw])
    stops = np.searchsorted(begins, ends)
    runs = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
    for k in range(WIDTH):
        runs += words[k : k + len(runs)] * WORD_WEIGHTS[k]
    runs = mixed(runs)
    out, start = [], 0
    for stop in stops:
        n = stop - start
        if n >= WIDTH:
            out.append(np.unique(runs[start : stop - WIDTH + 1]))
        else:
            whole = (words[start:stop] * WORD_WEIGHTS[:n]).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)
            out.append(mixed(whole)[: min(n, 1)])
        start = stop
    return out
