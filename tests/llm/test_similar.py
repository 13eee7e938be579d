"""Near duplicates, components, benchmark leaks and neighbours against brute force."""

import random

import numpy as np

from blotter.llm.components import connected_components
from blotter.llm.leakage import find_leaks
from blotter.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from blotter.llm.vector_tree import fit_tree, nearest


def edited(random_, words, share):
    return [random_.choice("abcdefgh") * 3 if random_.random() < share else w for w in words]


def texts():
    """Made-up groups: exact copies, light and heavy edits of one text, and odd rows."""
    r = random.Random(8)
    rows = []
    for group in range(12):
        base = [f"w{r.randrange(5000)}" for _ in range(r.choice([3, 30, 200]))]
        rows += [(len(rows) + i, " ".join(edited(r, base, s))) for i, s in enumerate([0, 0, 0.01, 0.02, 0.03, 0.05, 0.1])]
    n = len(rows)
    return rows + [(n, None), (n + 1, ""), (n + 2, rows[0][1].upper()), (n + 3, "one"), (n + 4, "One"), (0, rows[0][1])]


def test_groups_follow_all_links(spark):
    rows = texts()
    words = [(t or "").lower().split() for _, t in rows]
    sets = [{tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set() for w in words]
    label = [i for i, _ in rows]
    for _ in range(len(rows)):
        before = list(label)
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    df = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string")
    got = [tuple(r) for r in group_near_duplicates(df, words=4).collect()]
    assert [(r[2], r[3]) for r in got if r[0] is None] == [(None, True)]
    want = [(i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, label)]
    assert sorted(r for r in got if r[0] is not None) == sorted(want)


def test_one_of_repeated_rows_stays(spark):
    df = spark.createDataFrame([(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "A b c d e f g"), (3, "else")], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(df).collect()) == [1, 3]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_leaks_need_most_of_an_item(spark):
    r = random.Random(2)
    item = [f"v{i}" for i in range(40)]
    filler = lambda n: [f"f{r.randrange(10**6)}" for _ in range(n)]
    rows = [
        (1, " ".join(filler(3000) + item + filler(2000))),
        (2, "; ".join(item).upper()),
        (3, " ".join(item[:20])),
        (4, " ".join(filler(50))),
        (5, None),
        (6, " ".join(item[:36] + ["changed"] + filler(4))),
        (None, " ".join(item)),
    ]
    items = [(10, " ".join(item)), (11, "not there"), (12, None), (13, " ?")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.containment * 36) for r in found.collect()} == {(1, 10): 36, (2, 10): 36, (6, 10): 32}


def test_short_items_occur_as_a_whole(spark):
    # Made-up answers of one to five words, in texts that hold all, part or the end of them.
    rows = [(1, "So the Answer is 42."), (2, "the answer is"), (3, "42"), (4, "one two three four five"), (5, "is 42"), (6, None), (7, "")]
    items = [(10, "answer is 42"), (11, "42!"), (12, "two three four five"), (13, "one two three four five"), (14, "the answer is 43"), (15, "")]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.containment) for r in find_leaks(documents, benchmark).collect()}
    assert found == {(1, 10, 1.0), (1, 11, 1.0), (3, 11, 1.0), (5, 11, 1.0), (4, 12, 1.0), (4, 13, 1.0)}
    assert [(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark, min_words=5).collect()] == [(4, 13)]
    assert find_leaks(documents, benchmark.limit(0)).count() == find_leaks(documents.limit(0), benchmark).count() == 0


def test_neighbours(spark):
    r = np.random.default_rng(4)
    points = np.concatenate([r.normal(size=(900, 8)), np.tile(r.normal(size=8), (60, 1))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0, None] * 4), (2004, [1.0]), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    tree = fit_tree(df, leaf_rows=40)
    got = nearest(df, df.where("vec_id % 100 = 0"), tree).toPandas()
    assert set(got.query_id) == set(range(0, 960, 100))
    hits = 0
    for query, part in got.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(points)), far)) if i != query][:10]
        hits += len(set(order) & set(part.vec_id))
        assert np.allclose(part.score, far[part.vec_id], rtol=0, atol=1e-12)
        assert list(zip(part.score, part.vec_id)) == sorted(zip(part.score, part.vec_id))
    assert hits >= 90
    copies = nearest(df, df.where("vec_id = 950"), tree).orderBy("rank").collect()
    assert [r.vec_id for r in copies] == list(range(900, 910))
    empty = df.limit(0)
    assert nearest(empty, empty, fit_tree(empty)).count() == 0
