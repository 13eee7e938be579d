"""Passage removal and suffix sorting against brute force, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import passages, suffix_sort
from blotter.llm.hashing import Hasher
from blotter.llm.repeated_bytes import ByteWindows, remove_repeated_bytes
from blotter.llm.repeated_words import remove_repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(random_, n):
    return " ".join(random_.choice(["ba", "né", "kilo", "tu", "Or", "zebra.", "x"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Shared passages at odd places, copies, loops, very long words, empty and null texts."""
    r = random.Random(3)
    passage, longer = sentence(r, 45), sentence(r, 90)
    rows = [(i, " ".join([sentence(r, r.randrange(60)), r.choice([passage, longer, ""]), sentence(r, r.randrange(40))])) for i in range(40)]
    rows += [(40, rows[3][1]), (41, "la " * 120), (42, "x" * 4000), (43, "y" + "x" * 300), (44, ""), (45, None), (46, " \n"), (47, "one")]
    rows += [(3, rows[3][1]), (None, longer), (48, passage[:-3]), (49, " ".join([passage, passage]))]
    return rows


@pytest.fixture(autouse=True, scope="module")
def small_blocks():
    """Several blocks, so that texts meet across them."""
    before, passages.BLOCK_BYTES = passages.BLOCK_BYTES, 3000
    yield
    passages.BLOCK_BYTES = before


@pytest.fixture(params=[passages.GROUP_UNITS, 2000, 0])
def group_units(request, monkeypatch):
    """Groups with room for all anchors, for some and for none."""
    monkeypatch.setattr(passages, "GROUP_UNITS", request.param)


def test_words_go_where_a_run_starts_twice(spark, rows, group_units):
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(w), len(gone), [v for i, v in enumerate(w) if i not in gone]))
    df = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, start string")
    got = remove_repeated_words(df)
    assert got.columns == ["doc_id", "text", "start", "n_words", "n_removed"]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or ""))) for r in got.collect())


def test_bytes_go_where_an_earlier_document_has_them(spark, rows, group_units):
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for doc_id, b in texts:
        for i in range(len(b) - 49):
            if doc_id is not None:
                first[b[i : i + 50]] = min(doc_id, first.get(b[i : i + 50], doc_id))
    want = []
    for doc_id, b in texts:
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if doc_id is not None and first[b[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        want.append((doc_id, len(b), spans, hashlib.sha256(bytes(v for v, g in zip(b, gone) if not g)).hexdigest()))
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], hashlib.sha256(r.kept).hexdigest()) for r in got]
    assert sorted(map(repr, want)) == sorted(map(repr, found))


@pytest.mark.parametrize("kept_bits", [0xFFFFFFFF, 0])
def test_segments_differ_though_part_of_their_hashes_agrees(monkeypatch, kept_bits):
    ranges = Hasher.ranges
    monkeypatch.setattr(Hasher, "ranges", lambda *a: ranges(*a) & np.uint64(kept_bits))
    r = random.Random(4)
    texts = [" ".join([sentence(r, 12), "a phrase that all texts share", sentence(r, 12)]) for _ in range(50)]
    table = pa.table({"_id": range(50), "text": texts})
    units = ByteWindows(50)
    survey = passages._survey(units, table, 1)
    spans = zip(survey.text, survey.start, survey.windows)
    contents = [texts[t].encode()[a : a + n + 49] for t, a, n in spans]
    assert len(set(zip(survey.segment, contents))) == len(set(survey.segment)) == len(survey.asked)


def test_groups_have_a_size_limit():
    """Segments of one anchor that exceed it are spread; the others stay together."""
    asked = np.zeros(30, passages.ASKED)
    asked["high"], asked["content"], asked["units"] = [1] * 20 + [2] * 10, range(30), 60
    table = pa.table({"_block": [0], "base": [0], "asked": [asked.tobytes()]})
    told = np.frombuffer(passages._answer(table, 1000).column("reply")[0].as_py(), passages.ANSWERED)
    assert (told["rivals"][np.argsort(told["segment"])] == [passages.SPREAD] * 20 + [1] * 10).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(none).count() == 0
    assert remove_repeated_bytes(none).count() == 0


@pytest.mark.parametrize("direct", [0, 50])
def test_suffix_order(monkeypatch, direct):
    monkeypatch.setattr(suffix_sort, "DIRECT_ITEMS", direct)
    monkeypatch.setattr(suffix_sort, "MEMORY_ITEMS", 20)
    r = np.random.default_rng(5)
    for _ in range(400):
        text = r.integers(0, r.integers(1, 5), r.integers(0, 80))
        want = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_sort.suffix_order(text).tolist() == want


def test_suffixes_of_bytes_have_short_keys(monkeypatch):
    """Keys of 16 bits are sorted in linear time; characters beyond them still get longer ones."""
    kinds, queue = [], suffix_sort.SuffixQueue
    monkeypatch.setattr(suffix_sort, "SuffixQueue", lambda keys: kinds.append(keys.dtype) or queue(keys))
    for high in (256, 2**15 - 2, 2**15 - 1, 2**15, 2**20):
        text = np.array([3, high, 3, high, high - 1, 3, high, 0, high])
        kinds.clear()
        want = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_sort.suffix_order(text).tolist() == want
        assert {k.itemsize for k in kinds} == {2 if high < 2**15 - 1 else 4}


@pytest.mark.parametrize("ranges", [1, 7, 2**17])
def test_few_segments_are_sorted_by_all_keys(monkeypatch, ranges):
    """Only those that share their anchor are, and the order is that of all keys."""
    r = np.random.default_rng(6)
    anchor = np.append(r.integers(0, 2**48, 5000, np.uint64), r.integers(0, 9, 500, np.uint64))
    others = tuple(r.integers(0, 3, len(anchor)) for _ in range(3))
    part = (anchor % np.uint64(ranges)).astype(np.int64)
    want, sort, sizes = np.lexsort((*others, anchor, part)), np.lexsort, []
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or sort(keys))
    assert passages._order(part, anchor, others).tolist() == want.tolist()
    assert sizes == [500]


def test_packed_records_are_small_when_compressed():
    """Ids and sizes hardly add to the hashes that blocks exchange."""
    r = np.random.default_rng(5)
    asked = np.zeros(1_000, passages.ASKED)
    for name in ("high", "low", "content", "check"):
        asked[name] = r.integers(0, np.iinfo(asked[name].dtype).max, 1_000, asked[name].dtype, endpoint=True)
    asked["first"], asked["units"] = r.integers(0, 50_000, 1_000), r.integers(50, 90, 1_000)
    packed = passages._packed(asked)
    assert passages._unpacked(packed, passages.ASKED) == asked.tobytes()
    hashes = 18 * len(asked)
    assert len(pa.Codec("lz4_raw").compress(packed, asbytes=True)) < hashes + 4 * len(asked)
