"""64-bit hashes of many substrings at once.

The hash of a substring is a polynomial in the mixed values of its symbols,
modulo 2**64.  With the running sums of one array of symbols at hand, the hash
of any span costs one subtraction and one multiplication, so every word, word
pair or fixed-length window of a batch of texts is hashed without a Python loop.

Modulo a power of two, long strings built by a certain rule are hashed alike
for every base.  So spans of more than ``LONG_SPAN`` symbols get a hash of
their own; these are few.
"""

from __future__ import annotations

import hashlib

import numpy as np

#: Longest span that is hashed by running sums alone; look-alikes begin at about 1,000 symbols.
LONG_SPAN = 256
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 .. n of the base and of its inverse; kept for the next batch."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 20)
        grown = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _powers = (grown[0], grown[1])
    return _powers


class SpanHashes:
    """Hashes of spans of one symbol array.

    ``values`` gives the mixed 64-bit value of each symbol, none of them 0.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers, self._inverse = _powers_up_to(n)
        self._values = values
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers[:n], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each span ``start[i] .. end[i]`` (end excluded)."""
        found = mix((self._sums[end] - self._sums[start]) * self._inverse[start])
        for k in np.flatnonzero(end - start > LONG_SPAN).tolist():
            digest = hashlib.blake2b(self._values[start[k]:end[k]].tobytes(), digest_size=8).digest()
            found[k] = int.from_bytes(digest, "little")
        return found

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` symbols, by its start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


def symbol_values(symbols: np.ndarray) -> np.ndarray:
    """Mixed values of unsigned integers, such as bytes or code points, for ``SpanHashes``."""
    return mix(symbols.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
