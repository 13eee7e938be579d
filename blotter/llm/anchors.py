"""Cutting texts into runs of windows that equal passages share.

Every window of consecutive units (words or bytes) is assigned the smallest hash among the
short grams inside it, its anchor. Equal windows have equal anchors wherever they stand, and
neighbouring windows mostly share theirs, so a text becomes a few long segments: runs of
windows with one anchor. Comparing segments finds what comparing all windows would.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from blotter.llm.hashing import Hasher


@dataclass
class Segments:
    """Parallel arrays: the text, its first window (a unit index within the batch), the number
    of windows, the anchor of each segment, and whether that occurs in it more than once."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    loops: np.ndarray


def segments(hasher: Hasher, units: np.ndarray, bounds: np.ndarray, window: int, gram: int, loops: bool) -> Segments:
    """The segments of texts ``units[bounds[t]:bounds[t + 1]]``; shorter texts have none.
    Only if ``loops`` is set are anchors counted; otherwise no segment is said to have two."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    if not counts.any():
        none = np.empty(0, np.int64)
        return Segments(none, none, none, np.empty(0, np.uint64), np.empty(0, bool))
    grams = least = hasher.grams(units, gram)
    # Minima over longer and longer runs of grams, up to all grams of a window.
    span, wanted = 1, window - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], counts)
    anchor = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    windows = np.diff(np.append(heads, len(at)))
    twice = np.zeros(len(heads), bool)
    if loops:
        sizes = windows + wanted - 1
        before = np.cumsum(sizes) - sizes
        inside = grams[np.arange(sizes.sum()) + np.repeat(at[heads] - before, sizes)]
        twice = np.add.reduceat((inside == np.repeat(anchor[heads], sizes)).astype(np.int64), before) > 1
    return Segments(text[heads], at[heads], windows, anchor[heads], twice)
