"""Finding windows of text that occur more than once in a corpus.

Texts are grouped into blocks of bounded size. Every block cuts its texts into segments (see
``anchors``) and asks, once for each distinct segment, which others have the same anchor. A
segment that occurs again as a whole is settled by that alone. Where texts part ways, the
anchor has several different segments; these, each sent once by the text that owns it, are
compared window by window. Such groups have a size limit: where the segments of an anchor do
not fit in, their windows are spread by their hashes instead. Questions and answers are packed arrays, one row for each pair of
block and anchor range, so a passage that millions of texts share costs one entry a block.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.anchors import segments
from blotter.llm.hashing import Hasher, text_slices

BLOCK_BYTES = 8_000_000
#: Units in all segments that are compared in one group.
GROUP_UNITS = 16_000_000
#: A distinct segment of a block: 48 bits of its anchor, two independent hashes of its content
#: (64 and 31 bits; segments are equal if both agree), the smallest id of a document with it,
#: its number of units, whether the block has it more than once, and whether its anchor occurs
#: in it twice: then windows can repeat inside it.
ASKED = np.dtype(
    [("high", "<u4"), ("low", "<u2"), ("content", "<u8"), ("check", "<u4"), ("first", "<i8"), ("units", "<u4"), ("many", "u1"), ("loops", "u1")]
)
#: The answer, where a segment's anchor occurs again: which segment of the block it is, the
#: smallest id anywhere, whether it occurs more than once, has rivals (other segments with its
#: anchor, or itself if it loops; ``SPREAD`` if these are too many for one group), and whether
#: this block owns it.
ANSWERED = np.dtype([("segment", "<u4"), ("first", "<i8"), ("many", "u1"), ("rivals", "u1"), ("owned", "u1")])
SPREAD = 2
#: A distinct window among the spread segments of a block: two hashes, its number in the block,
#: the smallest id of a document with it, and whether it occurs more than once.
WINDOW = np.dtype([("hash", "<u8"), ("check", "<u4"), ("window", "<u4"), ("first", "<i8"), ("many", "u1")])
#: Windows of an owned segment that occur elsewhere too.
FOUND = np.dtype([("segment", "<u4"), ("start", "<u4"), ("windows", "<u4")])


class Units(Protocol):
    """What texts are made of, and which windows of a segment count as repeated."""

    window: int
    gram: int
    #: Ranges of anchors for each block: with more of them, fewer segments are compared at once.
    ranges: int
    #: Whether a window can be repeated within one segment.
    loops: bool

    def split(self, hasher: Hasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all units and each text's range of them."""

    def contents(
        self, hasher: Hasher, data: np.ndarray, units: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> list[bytes]:
        """What ``repeated`` needs of each segment."""

    def repeated(self, contents: list[bytes], first: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(segment, window)`` pairs of repeated windows in one range of anchors."""

    def all_repeated(self, first: np.ndarray, many: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether all of a segment or window in document ``doc`` is repeated, by the answer for it."""


@dataclass
class Survey:
    """The segments of a block's texts, and its distinct segments in order of range and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    segment: np.ndarray
    asked: np.ndarray
    range: np.ndarray
    example: np.ndarray


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where any of the keys differs from the one before; true at the first place."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def _order(part: np.ndarray, anchor: np.ndarray, others: tuple[np.ndarray, ...]) -> np.ndarray:
    """The order of ``lexsort((*others, anchor, part))``. Most anchors occur once, so only the rest
    is sorted by all keys."""
    order = np.argsort(anchor)
    # Numbers of 16 bits are sorted in linear time.
    short = part.astype(np.uint16) if part.max(initial=0) < 2**16 else part
    order = order[np.argsort(short[order], kind="stable")]
    new = _changes(anchor[order])
    shared = np.flatnonzero(~(new & np.append(new[1:], True)))
    rest = np.sort(order[shared])
    order[shared] = rest[np.lexsort([key[rest] for key in (*others, anchor, part)])]
    return order


def _survey(units: Units, table: pa.Table, ranges: int) -> Survey:
    hasher, parts = Hasher(), []
    for lo, _, data, offsets in text_slices(table.column("text")):
        values, bounds = units.split(hasher, data, offsets)
        cut = segments(hasher, values, bounds, units.window, units.gram, units.loops)
        end = cut.start + cut.windows + units.window - 1
        content, check = hasher.ranges(values, cut.start, end), hasher.checks(values, cut.start, end)
        parts.append((cut.text + lo, cut.start - bounds[cut.text], cut.windows, cut.anchor, content, check, cut.loops))
    text, start, windows, anchor, content, check, loops = map(np.concatenate, zip(*parts))
    doc = table.column("_id").to_numpy()[text]
    anchor = anchor >> np.uint64(16)
    part = (anchor % np.uint64(ranges)).astype(np.int64)
    order = _order(part, anchor, (doc, check, content))
    new = _changes(anchor[order], content[order], check[order])
    heads = np.flatnonzero(new)
    segment = np.empty(len(order), np.int64)
    segment[order] = np.cumsum(new) - 1
    example = order[heads]
    asked = np.empty(len(heads), ASKED)
    asked["high"], asked["low"] = anchor[example] >> np.uint64(16), anchor[example] & np.uint64(0xFFFF)
    asked["content"], asked["check"], asked["first"] = content[example], check[example], doc[example]
    asked["many"] = np.diff(np.append(heads, len(order))) > 1
    asked["units"], asked["loops"] = windows[example] + units.window - 1, loops[example]
    return Survey(text, start, windows, segment, asked, part[example], example)


def _by_range(survey: Survey, picked: np.ndarray):
    """``(range, positions)`` for each range among the picked distinct segments."""
    cuts = np.flatnonzero(np.diff(survey.range[picked])) + 1
    return ((int(survey.range[p[0]]), p) for p in np.split(picked, cuts) if len(p))


def _packed(records: np.ndarray) -> bytes:
    """The first bytes of all records, then their second bytes and so on: most bytes of ids and
    sizes are zero, and standing together they compress well when Spark shuffles them."""
    return records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: np.dtype) -> bytes:
    """The records one after the other."""
    return np.frombuffer(packed, np.uint8).reshape(kind.itemsize, -1).T.tobytes()


def _concatenated(column, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The packed records of all rows, and the row each came from."""
    packed = [np.frombuffer(v, kind) for v in column.to_pylist()]
    return np.concatenate([np.empty(0, kind), *packed]), np.repeat(np.arange(len(packed)), [len(p) for p in packed])


def _answer(table: pa.Table, group_units: int) -> pa.Table:
    asked, row = _concatenated(table.column("asked"), ASKED)
    base = table.column("base").to_numpy()
    counts = np.bincount(row, minlength=len(base))
    segment = base[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    anchor = (asked["high"].astype(np.uint64) << np.uint64(16)) | asked["low"]
    order = np.lexsort((asked["first"], asked["check"], asked["content"], anchor))
    asked, row, segment, anchor = asked[order], row[order], segment[order], anchor[order]
    new_anchor, new = _changes(anchor), _changes(anchor, asked["content"], asked["check"])
    which, which_anchor = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
    heads = np.flatnonzero(new)
    out = np.empty(len(asked), ANSWERED)
    out["segment"], out["first"] = segment, asked["first"][heads][which]
    out["many"] = (np.bincount(which, asked["many"]) + np.bincount(which) > 1)[which]
    rivals = np.bincount(which_anchor[heads]) > 1
    contested = rivals[which_anchor] | (asked["loops"] > 0)
    # The anchors with the smallest segments in all share the group, the others are spread.
    sizes = np.bincount(which_anchor, asked["units"] * (contested & new))
    by_size = np.argsort(sizes, kind="stable")
    spread = np.empty(len(sizes), bool)
    spread[by_size] = np.cumsum(sizes[by_size]) > group_units
    out["rivals"], out["owned"] = np.where(spread[which_anchor], SPREAD, 1) * contested, new
    told = out["rivals"].astype(bool) | (np.bincount(which)[which] > 1)
    return _reply(table.column("_block").to_numpy()[row[told]], out[told], 1)


def _reply(block: np.ndarray, records: np.ndarray, step: int) -> pa.Table:
    order = np.argsort(block, kind="stable")
    block, records = block[order], records[order]
    heads = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else np.empty(0, int)
    packed = [part.tobytes() for part in np.split(records, heads[1:])] if len(heads) else []
    return pa.table({"_block": pa.array(block[heads], pa.int32()), "step": pa.array([step] * len(heads), pa.int32()), "reply": pa.array(packed, pa.binary())})


def _spread_windows(units: Units, table: pa.Table, survey: Survey, answers: np.ndarray):
    """``(segment, start, which, asked)``: every window of the spread segments that the block
    owns, the distinct window it is, and these as ``WINDOW`` records."""
    own = answers[(answers["rivals"] == SPREAD) & (answers["owned"] > 0)]
    example = survey.example[own["segment"]]
    order = np.argsort(survey.text[example], kind="stable")
    own, example = own[order], example[order]
    hasher, parts = Hasher(), [(np.empty(0, np.uint64), np.empty(0, np.uint32))]
    for lo, hi, data, offsets in text_slices(table.column("text")) if len(own) else ():
        here = example[slice(*np.searchsorted(survey.text[example], [lo, hi]))]
        if len(here):
            values, bounds = units.split(hasher, data, offsets)
            at = _runs(bounds[survey.text[here] - lo] + survey.start[here], survey.windows[here])
            parts.append((hasher.ranges(values, at, at + units.window), hasher.checks(values, at, at + units.window)))
    hashes, check = map(np.concatenate, zip(*parts))
    counts = survey.windows[example]
    segment, first = np.repeat(own["segment"], counts), np.repeat(own["first"], counts)
    many = np.repeat(own["many"], counts)
    order = np.lexsort((first, check, hashes))
    new = _changes(hashes[order], check[order])
    heads = np.flatnonzero(new)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    asked = np.empty(len(heads), WINDOW)
    asked["hash"], asked["check"], asked["first"] = hashes[order[heads]], check[order[heads]], first[order[heads]]
    asked["window"] = np.arange(len(heads))
    asked["many"] = np.bincount(which, many, len(heads)) + np.bincount(which, minlength=len(heads)) > 1
    return segment, _runs(np.zeros(len(own), np.int64), counts), which, asked


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1 ...`` for each start, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _settle_windows(table: pa.Table) -> pa.Table:
    """For windows that several blocks have: the smallest id anywhere."""
    asked, row = _concatenated(table.column("contents"), WINDOW)
    order = np.lexsort((asked["first"], asked["check"], asked["hash"]))
    asked, row = asked[order], row[order]
    new = _changes(asked["hash"], asked["check"])
    which = np.cumsum(new) - 1
    told = np.bincount(which)[which] > 1
    asked["first"], asked["many"] = asked["first"][new][which], 1
    return _reply(table.column("_block").to_numpy()[row[told]], asked[told], 3)


def _found(segment: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Repeated windows as ``FOUND`` records, one for each run of windows in a segment."""
    order = np.lexsort((window, segment))
    segment, window = segment[order].astype(np.int64), window[order]
    heads = np.flatnonzero(_changes(segment, window - np.arange(len(window))))
    found = np.empty(len(heads), FOUND)
    found["segment"], found["start"] = segment[heads], window[heads]
    found["windows"] = np.diff(np.append(heads, len(segment)))
    return found


REPLY = "_block int, step int, reply binary"


def mark_repeats(documents: DataFrame, units: Units, finish, schema: T.StructType) -> DataFrame:
    """Apply ``finish(table, text, start, end)`` to every block of ``documents``, where texts
    ``text`` hold repeated units from ``start`` to before ``end`` (spans can overlap).

    ``documents`` has ``_id`` (a number, not null) and ``text`` besides whatever ``finish``
    passes on. ``finish`` returns a table with ``schema``."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    ranges, group_units = blocks * units.ranges, GROUP_UNITS
    placed = documents.withColumn("_block", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        survey = _survey(units, table, ranges)
        rows = list(_by_range(survey, np.arange(len(survey.asked))))
        return pa.table(
            {
                "range": pa.array([r for r, _ in rows], pa.int32()),
                "_block": pa.array([table.column("_block")[0].as_py()] * len(rows), pa.int32()),
                "base": pa.array([p[0] for _, p in rows], pa.int64()),
                "asked": pa.array([_packed(survey.asked[p]) for _, p in rows], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        asked = [_unpacked(v, ASKED) for v in table.column("asked").to_pylist()]
        return _answer(table.set_column(table.schema.get_field_index("asked"), "asked", pa.array(asked, pa.binary())), group_units)

    def contest(table: pa.Table, replies: pa.Table) -> pa.Table:
        out = {"range": [], "_block": [], "segments": [], "first": [], "many": [], "sizes": [], "contents": []}
        answers, _ = _concatenated(replies.column("reply"), ANSWERED)
        answers = answers[(answers["rivals"] > 0) & (answers["owned"] > 0)]
        if table.num_rows and len(answers):
            survey = _survey(units, table, ranges)
            if (answers["rivals"] == SPREAD).any():
                windows = _spread_windows(units, table, survey, answers)[-1]
                # Ranges of their own, after those of the anchors.
                to = (windows["hash"] % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                for picked in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                    out["range"].append(ranges + int(to[picked[0]]))
                    out["_block"].append(table.column("_block")[0].as_py())
                    out["contents"].append(windows[picked].tobytes())
                    for name in ("segments", "first", "many", "sizes"):
                        out[name].append(b"")
                answers = answers[answers["rivals"] != SPREAD]
            answers = answers[np.argsort(answers["segment"])]
            examples = survey.example[answers["segment"]]
            contents = dict(_contents(units, table, survey, examples))
            at = np.full(len(survey.asked), -1)
            at[answers["segment"]] = np.arange(len(answers))
            for part, picked in _by_range(survey, answers["segment"].astype(np.int64)):
                told = answers[at[picked]]
                own = [contents[e] for e in survey.example[picked]]
                out["range"].append(part)
                out["_block"].append(table.column("_block")[0].as_py())
                out["segments"].append(picked.astype("<u4").tobytes())
                out["first"].append(told["first"].astype("<i8").tobytes())
                out["many"].append(told["many"].tobytes())
                out["sizes"].append(np.array([len(c) for c in own], "<u4").tobytes())
                out["contents"].append(b"".join(own))
        return pa.table(out, pa.schema([("range", pa.int32()), ("_block", pa.int32()), *((c, pa.binary()) for c in list(out)[2:])]))

    def settle(table: pa.Table) -> pa.Table:
        if table.column("range")[0].as_py() >= ranges:
            return _settle_windows(table)
        segment, row = _concatenated(table.column("segments"), np.dtype("<u4"))
        first, many, sizes = (_concatenated(table.column(c), np.dtype(k))[0] for c, k in (("first", "<i8"), ("many", "u1"), ("sizes", "<u4")))
        joined, ends = b"".join(table.column("contents").to_pylist()), np.cumsum(sizes.astype(np.int64))
        contents = [joined[a:b] for a, b in zip(ends - sizes, ends)]
        which, window = units.repeated(contents, first, many.astype(bool))
        order = np.lexsort((window, which))
        which, window = which[order], window[order]
        heads = np.flatnonzero(np.append(True, (np.diff(which) != 0) | (np.diff(window) > 1))) if len(which) else order
        found = np.empty(len(heads), FOUND)
        found["segment"], found["start"] = segment[which[heads]], window[heads]
        found["windows"] = np.append(window[heads[1:] - 1], window[-1:]) - window[heads] + 1
        return _reply(table.column("_block").to_numpy()[row[which[heads]]], found, 2)

    def mark(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema_table(schema)
        survey = _survey(units, table, ranges)
        first, many = survey.asked["first"].copy(), survey.asked["many"].astype(bool)
        steps = np.array(replies.column("step").to_pylist(), int)
        answers, _ = _concatenated(replies.filter(pa.array(steps == 1)).column("reply"), ANSWERED)
        first[answers["segment"]], many[answers["segment"]] = answers["first"], answers["many"] > 0
        doc = table.column("_id").to_numpy()[survey.text]
        whole = units.all_repeated(first[survey.segment], many[survey.segment], doc)
        text, start = survey.text[whole], survey.start[whole]
        end = start + survey.windows[whole] + units.window - 1
        found, _ = _concatenated(replies.filter(pa.array(steps == 2)).column("reply"), FOUND)
        if (answers["rivals"] == SPREAD).any():
            segment, window, which, asked = _spread_windows(units, table, survey, answers)
            told, _ = _concatenated(replies.filter(pa.array(steps == 3)).column("reply"), WINDOW)
            asked["first"][told["window"]], asked["many"][told["window"]] = told["first"], told["many"]
            again = units.all_repeated(asked["first"][which], asked["many"][which] > 0, first[segment])
            found = np.append(found, _found(segment[again], window[again]))
            found = found[np.argsort(found["segment"], kind="stable")]
        if len(found):
            # A segment's places in the block, next to what was found for it.
            places = np.flatnonzero(~whole & np.isin(survey.segment, found["segment"]))
            places = places[np.argsort(survey.segment[places], kind="stable")]
            lo = np.searchsorted(survey.segment[places], found["segment"], side="left")
            n = np.searchsorted(survey.segment[places], found["segment"], side="right") - lo
            which = np.repeat(np.arange(len(found)), n)
            place = places[np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            more = survey.start[place] + found["start"][which]
            text, start = np.append(text, survey.text[place]), np.append(start, more)
            end = np.append(end, more + found["windows"][which] + units.window - 1)
        return finish(table, text, start, end)

    asked = placed.groupBy("_block").applyInArrow(ask, "range int, _block int, base long, asked binary")
    answers = asked.groupBy("range").applyInArrow(answer, REPLY)
    grouped = placed.groupBy("_block")
    contested = grouped.cogroup(answers.groupBy("_block")).applyInArrow(
        contest, "range int, _block int, segments binary, first binary, many binary, sizes binary, contents binary"
    )
    found = contested.groupBy("range").applyInArrow(settle, REPLY)
    return grouped.cogroup(answers.unionAll(found).groupBy("_block")).applyInArrow(mark, schema)


def schema_table(schema: T.StructType) -> pa.Table:
    """An empty table with a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema).empty_table()


def _contents(units: Units, table: pa.Table, survey: Survey, examples: np.ndarray):
    """``(example, content)`` of the given segments."""
    hasher = Hasher()
    examples = examples[np.argsort(survey.text[examples], kind="stable")]
    for lo, hi, data, offsets in text_slices(table.column("text")):
        own = examples[slice(*np.searchsorted(survey.text[examples], [lo, hi]))]
        if len(own):
            values, bounds = units.split(hasher, data, offsets)
            starts = bounds[survey.text[own] - lo] + survey.start[own]
            yield from zip(own, units.contents(hasher, data, values, starts, survey.windows[own]))


def covered(count: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``count`` units lie in any of the spans."""
    depth = np.zeros(count + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0
