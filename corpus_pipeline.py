"""From raw documents to token ids, in five steps over the whole table.

Each step takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its result is written as
Parquet and read again for the next one. All but the last return the columns of documents,
further ones included, whatever their names. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import quote
from blotter.llm import leakage, near_duplicates, queries, toxicity
from blotter.llm.repeated_words import remove_repeated_words
from blotter.llm.tables import broadcast_if_small, free_name, stored
from blotter.sources.tables import read_table


def _with_columns_of(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(*map(quote, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents whose expected severity of toxic language is too high. Null and empty
    texts stay; repeated rows are judged alike."""
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    name = free_name(docs, "severity")
    judged = toxicity.severity(docs, model, tuple(docs.columns), name)
    return _with_columns_of(docs, judged.where(F.col(name) < queries.TOXIC_SEVERITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words: the one with the
    smallest id. Of rows that repeat both id and text one stays, texts without words and rows
    without an id all stay."""
    return _with_columns_of(docs, near_duplicates.drop_near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages of 35 words or more that occur twice; a document of which nothing is
    left goes. Null and empty texts stay; a row that repeats a long text counts as its copy."""
    total, removed = free_name(docs, "n_words"), free_name(docs, "n_removed")
    cut = remove_repeated_words(docs, counts=(total, removed))
    cut = cut.where((F.col(removed) == 0) | (F.col(removed) < F.col(total)))
    length = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return _with_columns_of(docs, cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that contain a benchmark item. Items of fewer than five words are common
    phrases and no reason to drop a document. Null and empty texts and rows without an id stay;
    rows that share an id are judged as one text."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    leaks = leakage.find_leaks(docs, benchmark, min_words=leakage.WORDS_PER_SHINGLE).select("doc_id").distinct()
    return _with_columns_of(docs, docs.join(broadcast_if_small(stored(leaks, "leaks")), "doc_id", "left_anti"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids, decoded_sha256``: the ids packed as little-endian 32-bit
    integers, and a digest of the bytes they decode to, which equals that of the text. A null or
    empty text has no tokens."""
    count = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return queries.tokens(docs).select("doc_id", count, "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaked),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all steps for the table of documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), f"corpus-{name}")
    return docs
