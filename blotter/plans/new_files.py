"""The job over extract files as they are added.

A run reads only files that no earlier run has finished, and reports on all files so far. A
file stream keeps the finished files in its checkpoint. Each of its batches leaves one small
record, written as a single file: what its lines add to every cluster, and how many were
dropped. A batch that is repeated after a failure has the same number and the same content, so
it counts once.

Files may not change once they are there. An empty file is finished without being counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.features import FEATURES, build_features
from blotter.operators.ingest import with_parse
from blotter.operators.kmeans import Center, with_labels
from blotter.plans.workspace import path_exists
from blotter.sources.text_lines import number_lines, stream_lines

REPORT = (
    "cluster_id INT, files_read BIGINT, n_new BIGINT, n BIGINT, time_code DOUBLE, category_code DOUBLE, area_code DOUBLE, "
    "category STRING, time_of_day STRING, area INT, records_read BIGINT, records_dropped BIGINT, records_kept BIGINT"
)


def _record(lines: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """What numbered lines add to each cluster; dropped lines are those without a cluster.
    Whole-number sums of 38 digits are exact."""
    labelled = with_labels(build_features(with_parse(lines)), FEATURES, centers)
    smallest = lambda code, value: F.min(F.struct(code, "source_file", "line_no", value))
    return labelled.groupBy("cluster_id").agg(
        F.count("*").alias("n"),
        *(F.sum(F.col(c).cast("decimal(20,0)")).cast("decimal(38,0)").alias(c) for c in FEATURES),
        smallest("category_code", "category").alias("category"),
        smallest("time_code", "time_of_day").alias("time_of_day"),
        F.min("area").alias("area"),
    )


def run_new_files(
    spark: SparkSession, files: str, state: str, centers: Sequence[Center], by_source_folder: bool = False
) -> DataFrame:
    """Take in the files under ``files`` that are new since the last run with this ``state``
    folder, and report per cluster of the given ``centers``.

    ``files_read`` and ``n_new`` are what this run read; all other columns cover all files so
    far: the members, the means of their codes (the given centre if there are none), and the
    category, clock time and area with the smallest codes, ties to the first file and line."""
    done: list[int] = []

    def take_in(batch: DataFrame, number: int) -> None:
        lines, splits = number_lines(batch)
        files_read = splits.select("_path").distinct().count()
        tags = F.lit(number).cast("long").alias("batch"), F.lit(files_read).cast("long").alias("files")
        record = _record(lines, centers).select(*tags, "*")
        record.repartition(1).write.mode("append").parquet(f"{state}/records")
        done.append(number)

    stream = stream_lines(spark, files, by_source_folder).writeStream.foreachBatch(take_in)
    stream.option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return report_so_far(spark, state, centers, done)


def report_so_far(spark: SparkSession, state: str, centers: Sequence[Center], new: Sequence[int] = ()) -> DataFrame:
    """The report on all finished files; ``new`` are the batches to be counted as new."""
    found = {}
    files = 0
    if path_exists(spark, f"{state}/records"):
        records = spark.read.parquet(f"{state}/records").dropDuplicates(["batch", "cluster_id"])
        is_new = F.col("batch").isin(list(new))
        total = records.groupBy("cluster_id").agg(
            F.sum("n").alias("n"),
            F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("n_new"),
            *(F.sum(c).alias(c) for c in FEATURES),
            *(F.min(c).alias(c) for c in ("category", "time_of_day", "area")),
        )
        found = {r["cluster_id"]: r for r in total.collect()}
        files = records.where(is_new).select("batch", "files").distinct().agg(F.sum("files")).first()[0] or 0
    dropped = found.pop(None)["n"] if None in found else 0
    kept = sum(r["n"] for r in found.values())
    rows = []
    for cluster, center in centers:
        r = found.get(cluster)
        if r:
            means = [int(r[c]) / r["n"] for c in FEATURES]
            profile = (r["category"]["category"], r["time_of_day"]["time_of_day"], r["area"])
            rows.append((cluster, files, r["n_new"], r["n"], *means, *profile, kept + dropped, dropped, kept))
        else:
            rows.append((cluster, files, 0, 0, *center, None, None, None, kept + dropped, dropped, kept))
    return spark.createDataFrame(rows, REPORT)
