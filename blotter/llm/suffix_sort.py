"""Suffix sorting by recursive induction through disk-backed priority queues.

A suffix is small (S) or large (L) by how it compares with the one a character later. Once
the leftmost S suffixes are in order, two passes order all others: each suffix taken from
the queue puts its predecessor in, keyed by first character. To order the leftmost S suffixes
themselves, the stretches between them are ordered the same way and numbered; if numbers
repeat, the text of these numbers, at most half as long, is sorted by recursion, until it is
short enough to be sorted directly.

Suffixes leave the queue in batches: all that no suffix still to be put in can precede. So
numpy handles them in bulk, and what waits in the queue lies on disk beyond a set number.
"""

from __future__ import annotations

import tempfile
from itertools import pairwise

import numpy as np

from blotter.llm.hashing import Hasher

#: Waiting suffixes that a queue holds in memory (4 bytes each) before it writes to disk.
MEMORY_ITEMS = 4_000_000
RANGES = 256
#: Texts of up to this many characters are sorted directly.
DIRECT_ITEMS = 1_000_000
#: Positions and characters: texts are shorter than 2^31.
POSITION = np.int32


class SuffixQueue:
    """Positions ordered by an integer key, first in first out among equal keys.

    Keys taken out never fall. Positions wait in files, one for each range of keys; only the
    range being emptied is sorted in memory."""

    def __init__(self, keys: np.ndarray, memory_items: int = MEMORY_ITEMS):
        """``keys`` gives the key of every position that may be put in."""
        self.keys, self.memory_items = keys, memory_items
        counts = np.cumsum(np.bincount(keys))
        steps = np.searchsorted(counts, np.linspace(0, counts[-1], RANGES + 1)[1:-1], side="right")
        edges = np.unique(steps)
        # The range of every key: numbers this small are sorted in linear time.
        self.ranges = np.searchsorted(edges, np.arange(len(counts)), side="right").astype(np.uint8)
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(len(edges) + 1)]
        self.files: list = [None] * len(self.waiting)
        self.in_memory = 0
        self.range = -1
        self.open, self.open_keys = np.empty(0, POSITION), keys[:0]

    def put(self, positions: np.ndarray, keys: np.ndarray) -> None:
        to = self.ranges[keys]
        here = to == self.range
        if here.any():
            new, key = positions[here], keys[here]
            order = np.argsort(key, kind="stable")
            at = np.searchsorted(self.open_keys, key[order], side="right")
            self.open, self.open_keys = np.insert(self.open, at, new[order]), np.insert(self.open_keys, at, key[order])
        if not here.all():
            later, to = positions[~here], to[~here]
            order = np.argsort(to, kind="stable")
            later, to = later[order], to[order]
            cuts = [0, *(np.flatnonzero(to[1:] != to[:-1]) + 1).tolist(), len(to)]
            for a, b in pairwise(cuts):
                self.waiting[to[a]].append(later[a:b])
            self.in_memory += len(later)
            if self.in_memory > self.memory_items:
                self._write_out()

    def _write_out(self) -> None:
        for which, parts in enumerate(self.waiting):
            if parts:
                self.files[which] = self.files[which] or tempfile.TemporaryFile()
                self.files[which].write(np.concatenate(parts).tobytes())
                parts.clear()
        self.in_memory = 0

    def _read(self, which: int) -> np.ndarray:
        parts, file = self.waiting[which], self.files[which]
        self.in_memory -= sum(map(len, parts))
        if file:
            file.seek(0)
            parts = [np.frombuffer(file.read(), POSITION), *parts]
            file.close()
        self.waiting[which], self.files[which] = [], None
        return np.concatenate(parts) if parts else np.empty(0, POSITION)

    def head(self) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the lowest range that has any, in order, and their keys; none if all are out."""
        while not len(self.open) and self.range + 1 < len(self.waiting):
            self.range += 1
            found = self._read(self.range)
            keys = self.keys[found]
            order = np.argsort(keys, kind="stable")
            self.open, self.open_keys = found[order], keys[order]
        return self.open, self.open_keys

    def take(self, n: int) -> np.ndarray:
        taken, self.open, self.open_keys = self.open[:n], self.open[n:], self.open_keys[n:]
        return taken


def _induce(keys: np.ndarray, seeds: np.ndarray, induced: np.ndarray) -> np.ndarray:
    """All suffixes in queue order, from ``seeds`` in order. ``induced`` marks the positions
    that their successor puts in."""
    queue = SuffixQueue(keys)
    queue.put(seeds, keys[seeds])
    out = []
    never = np.iinfo(keys.dtype).max
    # The key of the suffix that each one puts in, if any.
    puts = np.append(never, np.where(induced, keys, never)[:-1]).astype(keys.dtype)
    while len((head := queue.head())[0]):
        positions, key = head
        new_keys = puts[positions]
        # A suffix is final unless one that an earlier suffix puts in has a lower key.
        late = key[1:] > np.minimum.accumulate(new_keys)[:-1]
        n = int(late.argmax()) + 1 if late.any() else len(key)
        out.append(queue.take(n))
        follows = new_keys[:n] != never
        if follows.any():
            queue.put(positions[:n][follows] - 1, new_keys[:n][follows])
    return np.concatenate(out)


def _direct_order(text: np.ndarray) -> np.ndarray:
    """Suffix order by doubling: ranks of runs of 1, 2, 4 ... characters. A suffix's rank is the
    first place its run can take, so those alone with their rank are not sorted again."""
    n, span = len(text), 1
    order = np.argsort(text)
    places, key = np.arange(n), text[order]
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0
    tied = order
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[tied] = places[new][np.cumsum(new) - 1] + 1
        shared = ~(new & np.append(new[1:], True))
        places, tied = places[shared], tied[shared]
        if not len(tied):
            return order
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + span, n)]
        by_key = np.argsort(key)
        key, tied = key[by_key], tied[by_key]
        order[places] = tied
        span *= 2


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of ``text`` (whole numbers from 0) in order.

    The end of the text counts as lower than any character."""
    text = np.asarray(text, POSITION)
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=POSITION)
    # Type S: lower than the next suffix. Runs of equal characters take the type after them.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rising = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    small = np.repeat(rising, np.diff(np.concatenate([[-1], change])))
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(POSITION)

    # Keys of 16 bits, which all texts of bytes have, are sorted in linear time.
    kind = np.uint16 if text.max() < 2**15 - 1 else POSITION

    def full(sorted_leftmost: np.ndarray) -> np.ndarray:
        keys = (2 * text + small).astype(kind)
        # The last suffix is large and has no successor to put it in: it leads its character.
        seeds = np.append(POSITION(n - 1), sorted_leftmost)
        up = _induce(keys, seeds, ~small)
        large = up[~small[up]]
        # Downwards, small suffixes come before large ones of the same first character.
        down = _induce(keys.max() - keys, large[::-1], small)
        return down[::-1]

    if not len(leftmost):
        return full(leftmost)
    first = leftmost[np.argsort(text[leftmost].astype(kind), kind="stable")]
    order = full(first)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]

    # Number the stretches from one leftmost S suffix to the next; equal ones share a number.
    end = np.minimum(np.append(leftmost[1:], n - 1) + 1, n)
    hasher = Hasher()
    stretch = hasher.ranges((text + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), leftmost, end)
    stretch[-1] = ~stretch[-1]
    place = np.empty(n, POSITION)
    place[leftmost] = np.arange(len(leftmost))
    ranked = place[order]
    number = np.empty(len(leftmost), np.int64)
    number[ranked] = np.cumsum(np.append(False, stretch[ranked][1:] != stretch[ranked][:-1]))
    if number.max() + 1 < len(leftmost):
        sort = _direct_order if len(number) <= DIRECT_ITEMS else suffix_order
        order = leftmost[sort(number)]
    return full(order)
