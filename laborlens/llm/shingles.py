"""Sets of hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from laborlens.llm.arrow import text_bytes
from laborlens.llm.hashing import PrefixHash, mix

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def shingle_sets(texts: pa.Array, words: int = 3) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A-Z are lower-cased and words are runs without ASCII white space.  A text
    with fewer words is one shingle; one without words has none.
    """
    buf, offsets = text_bytes(texts)
    inside = np.zeros(len(buf) + 2, bool)
    inside[1:-1] = ~_SPACE[buf]
    first = np.zeros(len(buf) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    hashes = PrefixHash(_LOWER[buf])(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    n = len(hashes) - words + 1
    joined = np.zeros(max(n, 0), np.uint64)
    for k in range(words if n > 0 else 0):
        joined = mix(joined + hashes[k : k + n])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            sets.append(_distinct(joined[a : b - words + 1]))
        elif b > a:
            short = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                short = mix(short + h + np.uint64(1))
            sets.append(short)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.empty(len(values), bool)
    keep[0] = True
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
