"""The corpus operators applied to whole tables.

Every function takes a session and the folder that holds the tables, and returns one result
table. Where only digests of a text are wanted, they are derived here from what the operator
returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, host_reputation, language, leakage, near_duplicates, quality, token_files, toxicity, vector_tree, whitening
from blotter.llm.repeated_bytes import remove_repeated_bytes
from blotter.llm.repeated_words import remove_repeated_words
from blotter.llm.tables import stored
from blotter.plans.workspace import new_run_folder
from blotter.sources.tables import read_table

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Expected severity from which a text is rejected.
TOXIC_SEVERITY = 0.5


def _texts(spark: SparkSession, base: str, *more: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", "text", *more)


def bytes_after_removal(spark: SparkSession, base: str) -> DataFrame:
    """Per document what is left once 50-byte strings of earlier documents are cut out."""
    return remove_repeated_bytes(_texts(spark, base)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page judged by URL rules, else by its host's reputation. A page counts as bad if
    the label with its number says toxic or of low quality."""
    labels = read_table(spark, base, "labels")
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality")).alias("bad")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), bad)
    return host_reputation.judge_urls(read_table(spark, base, "pages"), outcomes, URL_RULES)


def tokens(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id, token_ids, decoded``: texts encoded and decoded again. The rank file defaults
    to the one in the folder that the environment variable TOKENIZER_DIR names. The ids are
    written to a table first, so that a task runs one Python worker at a time."""
    ranks = byte_bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = byte_bpe.encode_texts(documents.select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    return byte_bpe.decode_ids(stored(ids, "token-ids"), ranks)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded bytes."""
    return tokens(_texts(spark, base)).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest other vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return vector_tree.nearest(vectors, vectors.where("vec_id % 100 = 0"), vector_tree.fit_tree(vectors))


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks
    the others."""
    documents = _texts(spark, base, "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.fit_languages(documents.where(~held_out))
    found = language.identify(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Documents that share 80 % of their runs of four words, grouped through all links."""
    return near_duplicates.group_near_duplicates(_texts(spark, base), words=4, percent=80)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned without labels."""
    documents = _texts(spark, base)
    return quality.score_quality(documents, quality.fit_quality(documents))


def words_after_removal(spark: SparkSession, base: str) -> DataFrame:
    """Per document what is left once runs of 35 words that occur twice are cut out."""
    cut = remove_repeated_words(_texts(spark, base))
    blank = r"[ \t\n\x0B\f\r]+"
    kept = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), blank, " "), "^ | $", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.SeverityModel:
    """Learned from the documents that ``labels`` (``doc_id, toxic``) covers; labels that
    repeat an id count with the worst one."""
    grades = labels.groupBy("doc_id").agg(F.max("toxic").alias("grade"))
    return toxicity.fit_severity(documents.select("doc_id", "text").join(grades, "doc_id"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """The expected severity of toxic language in every document, and whether to reject it."""
    documents = _texts(spark, base)
    found = toxicity.severity(documents, toxicity_model(documents, read_table(spark, base, "labels")))
    return found.select("doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain benchmark items, with how much of the item they contain."""
    return leakage.find_leaks(_texts(spark, base), read_table(spark, base, "benchmark"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector on the four leading components of the embeddings, scaled to unit variance,
    with its distance from the mean and the share of variance that each component explains."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*(F.lit(float(v / model.trace)) for v in model.variances))
    each = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def token_file_digests(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document lies in the token files written for all of them, and a checksum of
    its ids there. The tokenizer defaults to a file in the folder that TOKENIZER_DIR names."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_run_folder(spark, "token-files")
    token_files.write_dataset(_texts(spark, base), folder, tokenizer)
    return token_files.read_dataset(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
