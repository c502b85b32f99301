"""Polynomial hashes of many substrings of a buffer at once, in NumPy.

``prefixes(buffer)[i]`` is the hash of the first ``i`` bytes modulo 2**64. Because the
base is odd it has an inverse, so the hash of any slice follows from two prefixes and
does not depend on where the slice lies.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for buffers of up to ``size`` bytes."""
    inverse = pow(BASE, -1, 2**64)
    tables = []
    for factor in (BASE, inverse):
        steps = np.full(size + 1, factor, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, int(length).bit_length()))


def prefixes(buffer: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of a uint8 buffer, from the empty one to the whole."""
    powers, _ = _tables(len(buffer))
    out = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[buffer] * powers[: len(buffer)], out=out[1:])
    return out


def slices(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mixed 64-bit hashes of the slices ``[start, end)``."""
    _, inverse = _tables(len(prefix) - 1)
    return mix((prefix[end] - prefix[start]) * inverse[start])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each uint64 over all its bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values
