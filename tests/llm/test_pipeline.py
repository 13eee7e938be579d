"""The steps from documents to token ids, on rows made up for the tests."""

import random

import pytest

import corpus_pipeline
from blotter.llm import queries

EXTRA = ["severity", "_id", "_block", "n_words", "n_removed", "_column0", "a.b"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with further columns whose names the steps use themselves."""
    r = random.Random(6)
    words = lambda n: " ".join(f"w{r.randrange(10**6)}" for _ in range(n))
    near, passage, item = words(100), words(40), words(20)
    texts = {
        1: near, 2: near + " more", 3: f"{words(30)} {passage}", 4: f"{passage} {words(30)}", 5: f"{words(50)} {item} {words(50)}",
        6: None, 7: "", 8: words(60), 9: f"{words(10)} short item {words(10)}",
    }
    # Made-up insults.
    texts |= {i: f"{words(20)} gruk blarg {words(20)}" if i % 2 else words(40) for i in range(100, 200)}
    rows = [(i, t, len(t or ""), *[f"{c} {i}" for c in EXTRA]) for i, t in texts.items()]
    columns = ", ".join(f"`{c}` string" for c in EXTRA)
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, f"doc_id long, text string, n_chars long, {columns}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(100, 180)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "short item")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_each_step_drops_what_it_should(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {
        "toxicity": set(range(101, 200, 2)), "near_duplicates": {2}, "repeated_passages": set(), "benchmark_leaks": {5},
    }
    left = set(texts)
    for name, step in corpus_pipeline.STAGES[:-1]:
        result = corpus_pipeline.stored(step(spark, docs, folder), name)
        rows = result.collect()
        left -= gone[name]
        assert (name, {r.doc_id for r in rows}) == (name, left) and len(rows) == len(left)
        assert result.columns == docs.columns
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in EXTRA)
        docs = result
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept[3].text == " ".join(texts[3].split()[:30]) and kept[4].text == " ".join(texts[4].split()[40:])
    assert all(r.text == texts[i] for i, r in kept.items() if i not in (3, 4))
    assert all(r.n_chars == len(r.text or "") for r in kept.values())


def test_counts_take_the_place_of_columns_with_their_names(spark):
    df = spark.createDataFrame([(1, "a b", "x", "y")], "doc_id long, text string, N_words string, other string")
    got = queries.remove_repeated_words(df)
    assert got.columns == ["doc_id", "text", "other", "n_words", "n_removed"]
    assert [tuple(r) for r in got.collect()] == [(1, "a b", "y", 2, 0)]
