"""Hashes of words and of word or byte windows, for whole Arrow batches of texts.

A text column's values lie in one buffer, so a batch is split and hashed with a few
numpy passes and no Python object per word. Hashes are polynomials modulo 2^64 over
random byte codes, read off prefix sums; windows of any length cost the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD_BREAKS = b" \t\n\x0b\x0c\r"
#: Texts are hashed in pieces of about this many bytes, so memory follows the piece.
PIECE_BYTES = 1 << 18
PRIME = np.uint64(2**31 - 1)


def text_slices(column, max_bytes: int = 2 * PIECE_BYTES):
    """Yield ``(lo, hi, data, offsets)`` for runs of rows whose UTF-8 bytes total at most
    ``max_bytes`` (one longer row stands alone). Nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    binary = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, where, what = binary.buffers()
    offsets = np.frombuffer(where, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(binary):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), len(binary))
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every bit of 64-bit values over all others."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Hasher:
    """Splits texts into words and hashes spans; one per task, as it keeps power tables."""

    def __init__(self, breaks: bytes = WORD_BREAKS, fold_case: bool = False):
        self.codes = np.random.default_rng(20240611).integers(1, 2**63, 256, np.uint64)
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.is_break = np.zeros(256, bool)
        self.is_break[list(breaks)] = True
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)
        self.prime_up = self.prime_down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            base = 0x9E3779B97F4A7C15
            for name, factor in (("up", base), ("down", pow(base, -1, 2**64))):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))
        return self.up[:n], self.down[:n]

    def words(self, data: np.ndarray, offsets: np.ndarray):
        """``(starts, ends, bounds)``: byte spans of the words and, per text, the range
        ``bounds[t]:bounds[t + 1]`` of its words."""
        gap = self.is_break[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.ones(len(data), bool)
        before[1:] = gap[:-1]
        starts = np.flatnonzero(~gap & (before | edge[:-1]))
        after = np.ones(len(data), bool)
        after[:-1] = gap[1:]
        ends = np.flatnonzero(~gap & (after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte span; spans are in order and don't overlap."""
        out = np.empty(len(starts), np.uint64)
        lo = 0
        while lo < len(starts):
            hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + PIECE_BYTES, side="right")))
            first, last = int(starts[lo]), int(ends[hi - 1])
            out[lo:hi] = self._between(self.codes[data[first:last]], starts[lo:hi] - first, ends[lo:hi] - first)
            lo = hi
        return mix(out)

    def _between(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = self._powers(len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=total[1:])
        return (total[ends] - total[starts]) * down[starts]

    def ranges(self, units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each range ``units[start:end]``; ranges may overlap."""
        return mix(self._between(units, starts, ends) + (ends - starts).astype(np.uint64))

    def checks(self, units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A second hash of each range, of 31 bits and independent of ``ranges``: a polynomial
        modulo the prime 2^31 - 1."""
        while len(self.prime_up) <= len(units):
            n = len(self.prime_up)
            for name, base in (("prime_up", 1_220_703_125), ("prime_down", pow(1_220_703_125, -1, int(PRIME)))):
                table = getattr(self, name)
                setattr(self, name, np.concatenate([table, table * np.uint64(pow(base, n, int(PRIME))) % PRIME]))
        total = np.zeros(len(units) + 1, np.uint64)
        terms = (units >> np.uint64(33)) * self.prime_up[: len(units)]
        # As 2^31 is 1 modulo the prime, adding the upper bits to the lower ones leaves the rest.
        np.cumsum((terms >> np.uint64(31)) + (terms & PRIME), out=total[1:])
        return ((total[ends] - total[starts]) % PRIME * self.prime_down[starts] % PRIME).astype(np.uint32)

    def grams(self, units: np.ndarray, length: int) -> np.ndarray:
        """A hash of every run of ``length`` units, quicker and less mixed than ``ranges``."""
        n = len(units) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        up, down = self._powers(len(units) + 1)
        total = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * up[:-1], out=total[1:])
        out = total[length:] - total[:-length]
        out *= down[:n]
        return out

    def windows(self, units: np.ndarray, bounds: np.ndarray, length: int, whole_if_shorter: bool = False):
        """Hashes of all runs of ``length`` units inside each text, with their own bounds.
        ``whole_if_shorter`` gives a shorter text that has units one run of all of them."""
        sizes = np.diff(bounds)
        counts = np.maximum(sizes - length + 1, 0)
        if whole_if_shorter:
            counts[(sizes > 0) & (sizes < length)] = 1
        own = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(own[-1]) + np.repeat(bounds[:-1] - own[:-1], counts)
        ends = np.minimum(starts + length, np.repeat(bounds[1:], counts))
        return self.ranges(units, starts, ends), own
