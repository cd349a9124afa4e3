"""Vectorised 64-bit hashes of substrings."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
PRIME = 2**31 - 1
PRIME_BASE = 1_284_865_837
# Substrings hashed at a time, which bounds the intermediate arrays.
CHUNK = 1 << 17
# A random value per byte keeps byte arithmetic out of the hashes.
BYTE_VALUE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the result (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=4)
def prime_powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo PRIME."""
    out = np.ones(n, np.uint64)
    size = 1
    while size < n:
        end = min(2 * size, n)
        out[size:end] = out[: end - size] * np.uint64(pow(base, size, PRIME)) % np.uint64(PRIME)
        size = end
    return out


class PrefixHash:
    """Polynomial hashes of any substrings of a byte buffer, from one pass over it.

    Modulo 2**64 alone, some strings collide under every base (those built by
    repeated swapping of two parts), so a second polynomial modulo a prime is
    mixed in.
    """

    def __init__(self, buf: np.ndarray):
        n = len(buf)
        size = 1 << n.bit_length()
        self.prefix, self.second = np.zeros((2, n + 1), np.uint64)
        np.cumsum(BYTE_VALUE[buf] * powers(BASE, n), out=self.prefix[1:])
        self.inverse = powers(BASE_INVERSE, n + 1)
        # Sums of products below the prime stay far from the end of the range.
        np.cumsum((BYTE_VALUE % np.uint64(PRIME))[buf] * prime_powers(PRIME_BASE, size)[:n] % np.uint64(PRIME), out=self.second[1:])
        self.second_inverse = prime_powers(pow(PRIME_BASE, -1, PRIME), size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of buf[start:end]; equal strings have equal hashes wherever they stand."""
        return self.checked(starts, ends)[0]

    def checked(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes, and the 31 bits of the second polynomial to tell apart strings whose hashes collide."""
        hashes, checks = np.empty(len(starts), np.uint64), np.empty(len(starts), np.uint32)
        for at in range(0, len(starts), CHUNK):
            part = slice(at, at + CHUNK)
            low, high = starts[part], ends[part]
            check = (self.second[high] - self.second[low]) % np.uint64(PRIME) * self.second_inverse[low] % np.uint64(PRIME)
            second = (check << np.uint64(32)) + (high - low).astype(np.uint64)
            hashes[part] = mix((self.prefix[high] - self.prefix[low]) * self.inverse[low] + mix(second))
            checks[part] = check
        return hashes, checks
