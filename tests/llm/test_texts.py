"""Tokens, URL verdicts and the classifiers."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, language, quality, toxicity
from blotter.llm.host_reputation import host_estimates, judge_urls, public_suffixes, with_levels
from blotter.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return read_table(spark, sf01, "documents")


def test_tokens_equal_those_of_whole_texts(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    long = "Löwe's 12 tails,\n\n  and more… 日本語　 " * 2500
    texts = [None, "", " ", "a", long, "x" * 50_000, "end" + " " * 60_000, " " * 30_000 + "b", "c" + "\n" * 25_000 + "d e" * 9000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).orderBy("doc_id").collect()
    for text, row in zip(texts, coded):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == whole.encode_ordinary(text or "")
        assert row.decoded.decode() == (text or "")


def test_urls(spark):
    rules = [("allow", "org/"), ("block", "a.org/x/"), ("block", "com/de/")]
    urls = {
        1: ("HTTP://Sub.A.org/x/1?q#f", "sub.a.org", "/x/1", "a.org/x/", "block"),
        2: ("http://ba.org/x/", "ba.org", "/x/", "org/", "allow"),
        3: ("http://org", "org", "", None, "allow"),
        4: ("http://b.com?u=http://c.com/de/", "b.com", "", None, "allow"),
        5: ("b.com/de/", "", "", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("http://bad.net/", "bad.net", "/", None, "block"),
        8: ("http://É.com/de/\n1", "É.com", "/de/\n1", "com/de/", "block"),
    }
    pages = [(i, u[0]) for i, u in urls.items()] + [(100 + i, f"http://{'bad' if i < 40 else f'h{i % 9}'}.net/") for i in range(200)]
    outcomes = spark.createDataFrame([(100 + i, int(i < 40)) for i in range(200)] + [(7, None)], "page_id long, bad int")
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), outcomes, rules)
    found = {r.page_id: tuple(r)[1:5] for r in got.collect()}
    assert len(found) == len(pages)
    assert {i: found[i] for i in urls} == {i: u[1:] for i, u in urls.items()}


def test_few_pages_lean_on_the_domain(spark):
    rows = [("a.x.net", 1)] * 30 + [("b.x.net", 1)] + [("c.y.net", 0)] * 30 + [("d.y.net", 1)]
    got = {r.host: r.bad_share for r in host_estimates(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["a.x.net"] > 0.9 and got["c.y.net"] < 0.1
    assert got["b.x.net"] > got["d.y.net"]


def test_hosts_without_labels_lean_on_domain_and_suffix(spark):
    # Made-up hosts: all labelled pages of bad.net and of the suffix "zip" are bad.
    hosts = [f"h{i % 8}.bad.net" for i in range(80)] + [f"h{i}.s{i % 40}.net" for i in range(400)] + [f"a.z{i % 20}.zip" for i in range(100)]
    outcomes = [(i, int("bad" in h or "zip" in h)) for i, h in enumerate(hosts)]
    new = {1000: ("new.bad.net", "block"), 1001: ("new.s1.net", "allow"), 1002: ("new.zip", "block"), 1003: ("new.org", "allow")}
    pages = [(i, f"http://{h}/") for i, h in enumerate(hosts)] + [(i, f"http://{h}/") for i, (h, _) in new.items()]
    pages = spark.createDataFrame(pages, "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(outcomes, "page_id long, bad int"), [("allow", "edu/")]).where("page_id >= 1000").collect()
    assert {r.page_id: (r.host, r.verdict) for r in got} == new
    assert all(r.labelled == 0 and 0 < r.bad_share < 1 for r in got)
    unlabelled = judge_urls(pages, spark.createDataFrame([], "page_id long, bad int"), [("allow", "edu/")])
    assert unlabelled.where("verdict = 'block'").count() == 0


def test_sites_under_one_public_suffix_are_apart(spark):
    want = {
        "a.b.co.uk": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "x.y.com": ("y.com", "com"), "org": ("org", "org"),
        "a.b.c.ck": ("b.c.ck", "c.ck"), "a.www.ck": ("www.ck", "ck"), "shop.com.au": ("shop.com.au", "com.au"),
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r.host: (r.domain, r.suffix) for r in with_levels(hosts, public_suffixes()).collect()} == want
    rows = [("bad.co.uk", 1)] * 200 + [(f"s{i % 40}.co.uk", 0) for i in range(400)] + [("good.co.uk", 0)]
    got = {r.host: r.bad_share_low for r in host_estimates(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["good.co.uk"] < 0.3 < got["bad.co.uk"]


def test_languages_of_held_out_documents(spark, documents):
    part = F.pmod("doc_id", F.lit(4))
    model = language.fit_languages(documents.where(part != 0))
    got = language.identify(documents.where(part == 0), model).join(documents.select("doc_id", "lang"), "doc_id").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.95
    assert got.score.between(0, 1).all()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — 34!"), (4, "é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]


def test_rare_languages_are_learned(spark, documents):
    # A made-up language, with 8 texts to learn from.
    r = np.random.default_rng(2)
    words = ["".join(r.choice(["kx", "uq", "zaa", "wy", "jo"], 3)) for _ in range(60)]
    rare = spark.createDataFrame([(-1 - i, " ".join(r.choice(words, 60)), "rare") for i in range(16)], "doc_id long, text string, lang string")
    known = documents.select("doc_id", "text", "lang").unionAll(rare.where("doc_id >= -8"))
    model = language.fit_languages(known, fit_rows=200, landmarks=40)
    assert "rare" in model.languages
    assert {r.lang_pred for r in language.identify(rare.where("doc_id < -8"), model).collect()} == {"rare"}


def test_fitting_languages_takes_little_memory(spark):
    # Made-up texts of two made-up languages.
    r = np.random.default_rng(3)
    rows = [(i, " ".join(r.choice([f"{'ka' if i % 2 else 'zo'}{j}" for j in range(50)], 30)), "ab"[i % 2]) for i in range(4000)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        model = language.fit_languages(known)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["a", "b"]
    assert peak < 250e6


def test_toxic_words_raise_severity(spark):
    # Made-up insults in made-up text.
    r = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        text = list(r.choice(words, 40)) + list(r.choice(["gruk", "blarg"], 0 if i % 4 else 1 + i % 3))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    graded = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_severity(graded)
    assert (np.diff(model.thresholds) >= 0).all()
    odd = [(1, None), (2, ""), (3, "w1 GRUK, w2 blarg"), (4, "w1 w2 w3"), (None, "gruk blarg")]
    got = [r.severity for r in toxicity.severity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()]
    assert max(got[0], got[1], got[3]) < 0.5 < min(got[2], got[4])


def test_quality_agrees_with_labels_it_never_saw(spark, documents, sf01):
    got = quality.score_quality(documents, quality.fit_quality(documents))
    both = got.withColumnRenamed("quality", "score").join(read_table(spark, sf01, "labels"), "doc_id").toPandas()
    assert both[both.quality == 1].kept.mean() > 0.97
    assert both[both.quality == 0].kept.mean() < 0.2


def test_no_language_is_known(spark):
    rows = [(1, "some text", None), (2, None, "en"), (3, "", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify(df, language.fit_languages(df))
    assert sorted(tuple(r) for r in got.collect()) == [(i, "und", 0.0) for i in (1, 2, 3)]
    assert language.identify(df.limit(0), language.fit_languages(df.limit(0))).count() == 0
