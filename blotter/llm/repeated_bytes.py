"""Removing byte strings that an earlier document has too, by suffix sorting.

Texts that may share strings are cut into short segments, brought together by content
(``passages``) and sorted by all their suffixes (``suffix_sort``). Equal strings are then
neighbours, and each belongs to the document with the smallest id among them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.hashing import text_slices
from blotter.llm.passages import covered, mark_repeats
from blotter.llm.suffix_sort import suffix_order

COMPARED_AT_ONCE = 200_000


class ByteWindows:
    """Runs of bytes; a window is repeated if it also starts in a document of smaller id."""

    gram = 16
    ranges = 8
    loops = False

    def __init__(self, window: int):
        self.window = window

    def split(self, hasher, data, offsets):
        return hasher.codes[data], offsets

    def contents(self, hasher, data, units, starts, windows):
        return [data[a:b].tobytes() for a, b in zip(starts, starts + windows + self.window - 1)]

    def repeated(self, contents, first, many):
        if not contents:
            return np.empty(0, int), np.empty(0, int)
        sizes = np.array([len(c) + 1 for c in contents])
        # Whole numbers of 64 bits are compared, so there has to be room after the last window.
        width = -(-self.window // 8) * 8
        data = np.frombuffer(b"\0".join([*contents, bytes(width)]), np.uint8)
        # Character 0 ends each segment, so bytes move up by one.
        text = data[: sizes.sum()].astype(np.int32) + 1
        text[np.cumsum(sizes) - 1] = 0
        segment = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        place = np.arange(len(text), dtype=np.int32) - np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
        order = suffix_order(text)
        order = order[place[order] + self.window < sizes[segment[order]]]
        equal = np.zeros(len(order), bool)
        rows = np.lib.stride_tricks.sliding_window_view(data, width)
        for lo in range(1, len(order), COMPARED_AT_ONCE):
            block = rows[order[lo - 1 : lo + COMPARED_AT_ONCE]]
            block[:, self.window :] = 0
            block = block.view(np.uint64)
            equal[lo : lo + COMPARED_AT_ONCE] = np.logical_and.reduce([part[1:] == part[:-1] for part in block.T])
        owner = first[segment[order]]
        heads = np.flatnonzero(~equal)
        smallest = np.minimum.reduceat(owner, heads) if len(heads) else owner
        repeated = order[smallest[np.cumsum(~equal) - 1] < owner]
        return segment[repeated], place[repeated]

    def all_repeated(self, first, many, doc):
        return first < doc


def remove_repeated_bytes(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` without ``text``, with ``n_bytes``, ``removed`` and ``kept`` added.

    A byte of a text's UTF-8 form goes if a string of ``window`` bytes that covers it also
    starts in a document with a smaller ``doc_id``; texts are judged as they come, and strings
    never cross them. ``removed`` lists the spans cut out (``start``, ``end`` in bytes), each as
    long as possible; ``kept`` joins the other bytes, which need not be valid text. A null text
    counts as empty. Rows with a null id keep everything and take nothing from others."""
    names = [n for n in documents.columns if n != "text"]
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    added = [
        T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(span)), T.StructField("kept", T.BinaryType())
    ]
    schema = T.StructType([*(f for f in documents.schema.fields if f.name != "text"), *added])

    def finish(table: pa.Table, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
        order = np.argsort(text, kind="stable")
        text, start, end = text[order], start[order], end[order]
        totals, kept, first, last, counts = [], [], [], [], [0]
        for lo, hi, data, offsets in text_slices(table.column("text")):
            cuts = np.searchsorted(text, np.arange(lo, hi + 1))
            for i in range(hi - lo):
                own = data[offsets[i] : offsets[i + 1]]
                spans = slice(cuts[i], cuts[i + 1])
                if cuts[i] < cuts[i + 1]:
                    drop = covered(len(own), start[spans], end[spans])
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], drop.view(np.int8), [0]])))
                    first.append(edges[::2])
                    last.append(edges[1::2])
                    counts.append(len(edges) // 2)
                    kept.append(own[~drop].tobytes())
                else:
                    counts.append(0)
                    kept.append(own.tobytes())
                totals.append(len(own))
        ends = [np.concatenate([np.empty(0, np.int64), *part]) for part in (first, last)]
        removed = pa.ListArray.from_arrays(
            pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays([pa.array(e, pa.int64()) for e in ends], ["start", "end"])
        )
        new = [pa.array(totals, pa.int64()), removed, pa.array(kept, pa.binary())]
        return pa.table([*(table.column(n) for n in names), *new], [*names, "n_bytes", "removed", "kept"])

    known = documents.where(F.col("doc_id").isNotNull()).withColumn("_id", F.col("doc_id").cast("long"))
    loose = documents.where(F.col("doc_id").isNull()).withColumn("kept", F.coalesce("text", F.lit("")).cast("binary"))
    nothing = F.array().cast(T.ArrayType(span))
    loose = loose.select(*names, F.octet_length("kept").cast("long").alias("n_bytes"), nothing.alias("removed"), "kept")
    return mark_repeats(known, ByteWindows(window), finish, schema).unionAll(loose)
