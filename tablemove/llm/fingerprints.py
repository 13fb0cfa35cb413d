"""64-bit fingerprints of byte strings and of all their substrings, with numpy.

The fingerprint of a substring is a polynomial over its bytes modulo 2**64,
so prefix sums give the fingerprint of any substring in constant time.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, (2, 256), dtype=np.uint64)


class Powers:
    """Powers of the base and of its inverse, grown on demand and kept per process."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, 2 * len(self.up))
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_powers = Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Substrings:
    """Fingerprints of the substrings of one byte string; ``lane`` 0 and 1 are independent."""

    def __init__(self, data: bytes, lane: int = 0) -> None:
        codes = np.frombuffer(data, np.uint8)
        up, self._down = _powers.upto(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[lane][codes] * up[: len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of ``data[start:end]`` for arrays of starts and ends."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of every substring of ``size`` bytes, by start, not yet mixed."""
        count = len(self._sums) - size
        if count <= 0:
            return np.empty(0, np.uint64)
        return (self._sums[size:] - self._sums[:-size]) * self._down[:count]
