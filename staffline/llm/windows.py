"""Hashes of substrings, computed for all positions of a text at once.

A prefix sum of weighted byte codes gives the polynomial hash of any
substring in constant time; arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers; the longest row asked for so far is kept."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits, so that any part of a hash can serve as one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """The running sum from which `substring_hashes` reads; one longer than the data."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per [start, end), equal for equal substrings anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `width` words.

    Words are separated by ASCII white space and compared with A-Z lowered.
    A text of fewer words counts as one run; no words give none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    return np.unique(substring_hashes(prefix_sums(data), starts[:len(starts) - width + 1], ends[width - 1:]))
