"""Words of many texts at once, as 64-bit hashes computed over the texts' bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Return a table from byte to letter: 0 for separators, else the byte plus 1, A-Z lower-cased."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[0x41:0x5B] += 0x20
    for first, last in ranges:
        table[first:last + 1] = 0
    return table


#: Words end at a space, a tab or a line break.
BY_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BY_LETTER = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


class Words:
    """The words of an array of texts, in order.

    ``starts`` and ``ends`` are byte positions in the joined texts, ``offsets`` the index of each
    text's first word (and of the end), ``hashes`` a value for each word.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray = BY_LETTER):
        none, end = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\n"))
        joined = pc.binary_join_element_wise(texts.cast(pa.large_binary()), none, end,
                                             null_handling="replace", null_replacement=b"")
        at = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
        self.raw = np.frombuffer(joined.buffers()[2], np.uint8)[at[0]:at[-1]]
        letters = table[self.raw]
        inside = letters != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, at - at[0])
        size = 1 << max(16, len(letters).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * powers[:len(letters)], out=self._sums[1:])
        self.hashes = self.spans(self.starts, self.ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the bytes between each start and end; equal bytes give equal values anywhere."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def counts(self) -> np.ndarray:
        """Return the number of words of each text."""
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return for each word the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())
