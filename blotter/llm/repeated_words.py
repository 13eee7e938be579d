"""Removing passages of words that occur more than once.

Windows of consecutive words are brought together by the anchors they share (``passages``).
Stretches with a common anchor are compared as a whole between all places where they occur;
only where texts part ways are single windows compared. What repeats is marked at its place
in the source texts, and the marked words go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geometry import quote
from blotter.llm.hashing import Hasher, text_slices
from blotter.llm.passages import covered, mark_repeats


class WordWindows:
    """Runs of words; a window is repeated if it starts at any second place."""

    gram = 5
    ranges = 1
    loops = True

    def __init__(self, window: int):
        self.window = window

    def split(self, hasher, data, offsets):
        starts, ends, bounds = hasher.words(data, offsets)
        return hasher.spans(data, starts, ends), bounds

    def contents(self, hasher, data, units, starts, windows):
        ends = np.cumsum(windows)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + windows, windows)
        hashes = hasher.ranges(units, at, at + self.window)
        return [hashes[a:b].tobytes() for a, b in zip(ends - windows, ends)]

    def repeated(self, contents, first, many):
        sizes = np.array([len(c) // 8 for c in contents], int)
        hashes = np.frombuffer(b"".join(contents), np.uint64)
        segment = np.repeat(np.arange(len(sizes)), sizes)
        window = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = (counts[which] > 1) & ~many[segment]
        return segment[repeated], window[repeated]

    def all_repeated(self, first, many, doc):
        return many


def remove_repeated_words(documents: DataFrame, window: int = 35, counts: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """``documents`` with ``text`` cut, and the numbers of its words and of those removed added
    under the names ``counts``, in place of any columns of these names.

    Words are runs of anything but ASCII white space. A word goes if any run of ``window``
    words that covers it also starts at another place, in the same or another text; runs are
    judged on the texts as they come. The words kept are joined by single blanks. A text of
    which nothing goes stays as it is; a null text stays null and has no words."""
    names = [c for c in documents.columns if c.lower() not in [n.lower() for n in counts]]
    # Names of their own for the columns that pass through, so that they can't clash.
    inner = {c: c if c in ("doc_id", "text") else f"_column{i}" for i, c in enumerate(names)}
    documents = documents.select(*(F.col(quote(c)).alias(own) for c, own in inner.items()))
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def finish(table: pa.Table, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
        order = np.argsort(text, kind="stable")
        text, start, end = text[order], start[order], end[order]
        column, hasher, kept, totals, removed = table.column("text"), Hasher(), [], [], []
        for lo, hi, data, offsets in text_slices(column):
            starts, ends, bounds = hasher.words(data, offsets)
            cuts = np.searchsorted(text, np.arange(lo, hi + 1))
            for i in range(hi - lo):
                a, b = bounds[i], bounds[i + 1]
                gone = 0
                if cuts[i] == cuts[i + 1]:
                    kept.append(column[lo + i].as_py())
                else:
                    drop = covered(b - a, start[cuts[i] : cuts[i + 1]], end[cuts[i] : cuts[i + 1]])
                    gone = int(drop.sum())
                    whole = data[offsets[i] : offsets[i + 1]].tobytes()
                    spans = zip(starts[a:b][~drop] - offsets[i], ends[a:b][~drop] - offsets[i])
                    kept.append(b" ".join(whole[s:e] for s, e in spans).decode())
                totals.append(b - a)
                removed.append(gone)
        columns = [pa.array(kept, pa.string()) if n == "text" else table.column(n) for n in inner.values()]
        return pa.table([*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], [*inner.values(), "n_words", "n_removed"])

    # Null ids get numbers too: every text counts.
    numbered = documents.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return mark_repeats(numbered, WordWindows(window), finish, schema).toDF(*names, *counts)
