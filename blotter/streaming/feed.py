"""Structured Streaming jobs over the incident feed.

Messages are ``feed_offset, arrived_at, line``. A redelivered message is an exact copy of
the original under the same offset. Messages are parsed first and then kept once per
offset, so the state and the shuffle hold narrow rows, not lines. The state remembers every
offset: no message is dropped for landing late, however far behind others it is. On a feed
that runs for long, keep the state in RocksDB (see the README).

Every query keeps its progress in a checkpoint folder, so a restart resumes where
the last committed micro-batch ended: file sinks commit each batch exactly once, and
aggregate results are rewritten whole by each batch, which makes a replay harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.features import FEATURES, build_features
from blotter.operators.ingest import OK, malformed_lines, parse_incidents, with_parse
from blotter.operators.kmeans import Center, with_labels

FEED_SCHEMA = "feed_offset BIGINT, arrived_at TIMESTAMP_NTZ, line STRING"

def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of the Parquet files under ``path``, which may hold wildcards and
    name files or folders of files."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def incidents_once(feed: DataFrame) -> DataFrame:
    """``feed_offset, arrived_at`` and the incident of every message that parses, once."""
    return parse_incidents(feed, id_col="feed_offset", keep=("arrived_at",)).dropDuplicates(["feed_offset"])


def labelled_messages(feed: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """``feed_offset, arrived_at, cluster_id``: the nearest of ``centers`` for every message
    that parses, once."""
    labelled = with_labels(build_features(parse_incidents(feed, id_col="feed_offset", keep=("arrived_at",))), FEATURES, centers)
    return labelled.select("feed_offset", "arrived_at", "cluster_id").dropDuplicates(["feed_offset"])


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def _table_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Complete-mode result rewritten whole at ``path`` by every micro-batch."""

    def rewrite(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = df.writeStream.foreachBatch(rewrite).option("checkpointLocation", checkpoint).outputMode("complete")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_ingest(
    feed: DataFrame,
    incidents_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append parsed incidents to one table and unparsable messages, with their offset
    and reason, to a quarantine table."""
    incidents = incidents_once(feed)
    bad = malformed_lines(feed, id_col="feed_offset", keep=("arrived_at",)).dropDuplicates(["feed_offset"])
    return [
        _file_sink(incidents, incidents_path, f"{checkpoint_dir}/incidents", available_now),
        _file_sink(bad, quarantine_path, f"{checkpoint_dir}/quarantine", available_now),
    ]


def start_ingest_counts(
    feed: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running ``records_read, records_dropped, records_kept`` over distinct messages."""
    statuses = with_parse(feed, "line").select("feed_offset", "status").dropDuplicates(["feed_offset"])
    counts = statuses.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("status") != OK).alias("records_dropped"),
        F.count_if(F.col("status") == OK).alias("records_kept"),
    )
    return _table_sink(counts, path, checkpoint_dir, available_now)


def start_assignment(
    feed: DataFrame,
    centers: Sequence[Center],
    path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``feed_offset, cluster_id`` for every parsed message as it is processed."""
    labels = labelled_messages(feed, centers).select("feed_offset", "cluster_id")
    return _file_sink(labels, path, checkpoint_dir, available_now)


def start_daily_cluster_counts(
    feed: DataFrame,
    centers: Sequence[Center],
    path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Messages per arrival day and cluster, kept current. The state is one counter
    per ``(day, cluster)``, and a stamp running behind counts on its own day."""
    counts = (
        labelled_messages(feed, centers)
        .groupBy(F.to_date("arrived_at").alias("day"), "cluster_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _table_sink(counts, path, checkpoint_dir, available_now)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to finish (``availableNow`` triggers stop on their own)."""
    for q in queries:
        q.awaitTermination()
