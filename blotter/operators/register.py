"""A register of distinct incidents from the extract and the feed.

Lines are the same incident if their texts are equal once trailing commas are dropped. The
register is published as versions; each version also holds the offsets of all messages that it
has taken in, so merging a message again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ingest import INCIDENT_COLUMNS, parse_incidents
from blotter.sources.versions import publish, read_version

OFFSETS = "feed_offset BIGINT"


def _texts(lines: DataFrame, id_col: str, *keep: str) -> DataFrame:
    """Parsed incidents with their text without trailing commas."""
    texts = lines.withColumn("incident", F.rtrim("line", F.lit(",")))
    return parse_incidents(texts, id_col=id_col, keep=("incident", *keep))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("incident").agg(
        *(F.min(c).alias(c) for c in INCIDENT_COLUMNS),
        F.sum("n_extract").alias("n_extract"),
        F.sum("n_feed").alias("n_feed"),
        F.min("first_arrived_at").alias("first_arrived_at"),
    )


def start_register(lines: DataFrame, root: str) -> int:
    """Publish a register of the extract's lines under ``root``."""
    rows = _texts(lines, "line_id").selectExpr(
        "incident", *INCIDENT_COLUMNS, "1L AS n_extract", "0L AS n_feed", "CAST(NULL AS TIMESTAMP_NTZ) AS first_arrived_at"
    )
    spark = lines.sparkSession
    return publish(spark, root, {"register": _merged(rows), "messages": spark.createDataFrame([], OFFSETS)})


def merge_messages(messages: DataFrame, root: str) -> int:
    """Publish the next version of the register under ``root``, with the feed's messages."""
    spark = messages.sparkSession
    taken = read_version(spark, root, "messages")
    new = _texts(messages, "feed_offset", "arrived_at").dropDuplicates(["feed_offset"]).join(taken, "feed_offset", "left_anti")
    rows = new.selectExpr("incident", *INCIDENT_COLUMNS, "0L AS n_extract", "1L AS n_feed", "arrived_at AS first_arrived_at")
    register = _merged(read_version(spark, root, "register").unionByName(rows))
    return publish(spark, root, {"register": register, "messages": taken.union(new.select("feed_offset"))})


def read_register(spark: SparkSession, root: str) -> DataFrame:
    """``incident, category, time_of_day, area, n_extract, n_feed, first_arrived_at``."""
    return read_version(spark, root, "register").select(
        "incident", "category", "time_of_day", "area", "n_extract", "n_feed", "first_arrived_at"
    )
