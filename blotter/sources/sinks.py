"""Writing the job's outputs: centroid and record text in tuple layout, and the report.

Text outputs go to new folders and fail if the folder exists. Doubles print as the
shortest decimal that reads back as the same double, in ``d.ddd...E<exp>`` form for
magnitudes of at least 10^7 or below 10^-3.
The report is an appendable table of ``run_id, line_no, text`` so that every run's
lines are kept, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.text_format import double_text
from blotter.operators.ingest import INCOMPLETE, MALFORMED, OK, kept_incidents, with_parse
from blotter.plans.workspace import path_exists

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)


def centroid_lines(centroids: DataFrame, names: tuple[str, ...] = ("time_code", "category_code", "area_code")) -> DataFrame:
    """``line`` = ``((c1,c2,c3),cluster_id)`` for every centroid row."""
    coords = F.concat_ws(",", *[double_text(n) for n in names])
    return centroids.select(
        F.concat(F.lit("(("), coords, F.lit("),"), F.col("cluster_id").cast("string"), F.lit(")")).alias("line")
    )


def record_lines(labelled: DataFrame, label: str = "cluster_id") -> DataFrame:
    """``line`` = ``((time_of_day,category,area),cluster_id)`` with texts verbatim."""
    return labelled.select(
        F.concat(
            F.lit("(("),
            F.col("time_of_day"),
            F.lit(","),
            F.col("category"),
            F.lit(","),
            F.col("area").cast("string"),
            F.lit("),"),
            F.col(label).cast("string"),
            F.lit(")"),
        ).alias("line"),
        F.col(label).alias("cluster_id"),
    )


def refuse_existing(spark: SparkSession, *folders: str) -> None:
    """Raise before anything is written if one of the output folders exists."""
    for folder in folders:
        if path_exists(spark, folder):
            raise FileExistsError(f"output folder {folder} exists")


def write_centroids(centroids: DataFrame, path: str) -> None:
    """Save centroids as tuple text to a new folder (one small file: k rows)."""
    centroid_lines(centroids).coalesce(1).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_records(labelled: DataFrame, path: str, by_cluster: bool = False, label: str = "cluster_id") -> None:
    """Save labelled incidents as tuple text to a new folder, optionally one
    ``cluster_id=<id>`` sub-folder per cluster so a cluster can be read alone."""
    lines = record_lines(labelled, label)
    writer = (lines if by_cluster else lines.select("line")).write.mode("errorifexists").option("lineSep", "\n")
    if by_cluster:
        writer = writer.partitionBy("cluster_id")
    writer.text(path)


def write_incidents(lines: DataFrame, path: str, id_col: str = "line_id", line_col: str = "line") -> dict[str, int]:
    """Save the incidents of raw lines as a new Parquet table and return how many lines were read,
    incomplete, malformed and kept, counted in the same scan.

    Nothing is shuffled between counting and writing, so a task that runs again after an executor
    is lost counts once."""
    status, seen = F.col("status"), Observation()
    counts = {
        "records_read": F.count(F.lit(1)),
        "records_incomplete": F.count_if(status == INCOMPLETE),
        "records_malformed": F.count_if(status == MALFORMED),
        "records_kept": F.count_if(status == OK),
    }
    parsed = with_parse(lines.select(id_col, line_col), line_col).observe(seen, *(c.alias(n) for n, c in counts.items()))
    kept_incidents(parsed, id_col).write.mode("errorifexists").parquet(path)
    return {n: int(seen.get.get(n) or 0) for n in counts}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text output folder, one row per line."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def report_lines(summary: DataFrame, records_read: int, records_dropped: int, records_kept: int) -> DataFrame:
    """The report's lines for one run: ingest counts, then per cluster in id order its
    heading, crime type, common time and community. ``summary`` has one row per
    cluster (``cluster_id, category, time_of_day, area``); an empty cluster prints an
    empty type and time and community 0."""
    spark = summary.sparkSession
    head = spark.createDataFrame(
        [
            (1, f"Records Read: {int(records_read)}"),
            (2, f"Records Filtered: {int(records_dropped)}"),
            (3, f"Total Records for K-means: {int(records_kept)}"),
        ],
        "line_no INT, text STRING",
    )
    ranked = summary.withColumn("_pos", F.row_number().over(Window.orderBy("cluster_id")))
    body = ranked.select(
        "_pos",
        F.inline(
            F.array(
                F.named_struct(F.lit("j"), F.lit(0), F.lit("text"), F.concat(F.lit("Printing results for cluster "), F.col("cluster_id").cast("string"), F.lit(": "))),
                F.named_struct(F.lit("j"), F.lit(1), F.lit("text"), F.concat(F.lit("Crime Type: "), F.coalesce("category", F.lit("")))),
                F.named_struct(F.lit("j"), F.lit(2), F.lit("text"), F.concat(F.lit("Common Time: "), F.coalesce("time_of_day", F.lit("")))),
                F.named_struct(F.lit("j"), F.lit(3), F.lit("text"), F.concat(F.lit("Community: "), F.coalesce(F.col("area"), F.lit(0)).cast("string"))),
            )
        ),
    ).select((F.lit(3) + (F.col("_pos") - 1) * 4 + F.col("j") + 1).cast("int").alias("line_no"), "text")
    return head.unionByName(body)


def append_report(lines: DataFrame, path: str, run_id: str) -> None:
    """Append one run's lines to the report table at ``path``, keeping earlier runs."""
    lines.select(F.lit(run_id).alias("run_id"), "line_no", "text").coalesce(1).write.mode("append").parquet(path)


def read_report(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """One run's report lines, ``line_no, text``, in order."""
    return (
        spark.read.schema(REPORT_SCHEMA)
        .parquet(path)
        .where(F.col("run_id") == run_id)
        .select("line_no", "text")
        .orderBy("line_no")
    )
