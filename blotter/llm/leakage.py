"""Benchmark items that occur inside documents.

Minwise hashing estimates how much of a short item lies in a document of any length: under
a random order of all shingles, the chance that an item's smallest shingle is also in the
document equals the share of the item that the document holds. Every item is signed with
its smallest shingles under several orders. A size class settles how many orders, and how
many of those shingles a document must share to be a candidate. Candidates are verified on
the full shingle sets. Built from DataFrame expressions, aggregates and joins only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import broadcast_if_small, stored

WORDS_PER_SHINGLE = 5
#: Size classes: items of at most this many shingles (None: all larger ones), the number of
#: random orders, and how many of the orders' minima make a candidate. At 80 % containment an
#: item is missed with a chance below 1 in 100,000 in every class.
SIZE_CLASSES = ((16, 16, 5), (64, 24, 9), (None, 32, 14))


def word_rows(texts: DataFrame, key: str) -> DataFrame:
    """``key, _words``: the words of ``text``, runs of letters and digits in lower case."""
    split = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    # A generator of one row keeps Catalyst from splitting the text anew for every shingle.
    return texts.select(key, F.explode(F.array(split)).alias("_words"))


def shingle_rows(words: DataFrame, key: str, lengths: Sequence[int] = (WORDS_PER_SHINGLE,)) -> DataFrame:
    """``key, shingle`` from ``word_rows``: a hash of every run of as many words as ``lengths``
    say, repeats included."""
    size, shortest = F.size("_words"), min(lengths)
    runs = words.where(size >= shortest).select(key, "_words", F.explode(F.sequence(F.lit(0), size - shortest)).alias("_at"))
    hashes = [F.xxhash64(*(F.get("_words", F.col("_at") + i) for i in range(n))) for n in lengths]
    if len(hashes) == 1:
        return runs.select(key, hashes[0].alias("shingle"))
    inside = [F.when(F.col("_at") + n <= size, h) for n, h in zip(lengths, hashes)]
    return runs.select(key, F.explode(F.array(*inside)).alias("shingle")).where("shingle is not null")


def item_shingles(items: DataFrame, min_words: int = 1) -> tuple[DataFrame, list[int]]:
    """``item_id, shingle, size`` of all items, where an item of fewer than five words is one
    shingle of its whole length, and the lengths that shingles have. Items of fewer than
    ``min_words`` words are left out."""
    words = stored(word_rows(items, "item_id").where(F.size("_words") >= max(min_words, 1)), "benchmark-words")
    length = F.least(F.size("_words"), F.lit(WORDS_PER_SHINGLE))
    lengths = sorted(r[0] for r in words.select(length).distinct().collect()) or [WORDS_PER_SHINGLE]
    rows = [shingle_rows(words.where(length == n), "item_id", [n]) for n in lengths]
    shingles = reduce(DataFrame.unionAll, rows).distinct()
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("size"))
    return stored(shingles.join(sizes, "item_id"), "benchmark-shingles"), lengths


def _of_class(size: str, choose: int) -> Column:
    value = F.lit(SIZE_CLASSES[-1][choose])
    for row in reversed(SIZE_CLASSES[:-1]):
        value = F.when(F.col(size) <= row[0], row[choose]).otherwise(value)
    return value


def signatures(items: DataFrame) -> DataFrame:
    """``item_id, shingle, leads, needed`` from ``item_id, shingle, size``: the item's smallest
    shingles, under how many of its class's random orders each is the smallest, and how many
    orders a document has to share."""
    ordered = items.withColumn("order", F.explode(F.sequence(F.lit(1), _of_class("size", 1))))
    return (
        ordered.groupBy("item_id", "size", "order")
        .agg(F.min_by("shingle", F.xxhash64("shingle", "order")).alias("shingle"))
        .groupBy("item_id", "size", "shingle")
        .agg(F.count("*").alias("leads"))
        .select("item_id", "shingle", "leads", _of_class("size", 2).alias("needed"))
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_containment: float = 0.8, min_words: int = 1) -> DataFrame:
    """``doc_id, item_id, containment``: items with at least ``min_containment`` of their
    distinct shingles in the document.

    ``documents`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. An item of fewer
    than five words has to occur as a whole. Items of fewer than ``min_words`` words, texts
    without words and rows with a null id take no part. Rows that share an id count as one
    text."""
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    known = benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text")
    items, lengths = item_shingles(known, min_words)
    minima = stored(signatures(items), "benchmark-signatures")

    met = shingle_rows(word_rows(texts, "doc_id"), "doc_id", lengths).join(broadcast_if_small(minima), "shingle")
    candidates = (
        met.groupBy("doc_id", "item_id", "needed", "shingle")
        .agg(F.first("leads").alias("leads"))
        .groupBy("doc_id", "item_id", "needed")
        .agg(F.sum("leads").alias("met"))
        .where(F.col("met") >= F.col("needed"))
        .select("doc_id", "item_id")
    )
    candidates = stored(candidates, "leak-candidates")

    suspects = texts.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    held = shingle_rows(word_rows(suspects, "doc_id"), "doc_id", lengths).join(broadcast_if_small(items), "shingle").distinct()
    return (
        held.join(candidates, ["doc_id", "item_id"])
        .groupBy("doc_id", "item_id", "size")
        .agg(F.count("*").alias("held"))
        .select("doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment"))
        .where(F.col("containment") >= min_containment)
    )
