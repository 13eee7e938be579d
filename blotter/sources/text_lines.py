"""Reading extract files as lines, with each line's file and 1-based position.

Files are read with Spark's splittable text source, with ``'\\n'`` as the only line
separator, so carriage returns, NUL bytes and other odd characters stay in the text.
A line's position is recovered without shuffling the lines: within one input split
the rows keep file order and ``monotonically_increasing_id`` grows with it, so the
position is the number of lines in the earlier splits of the same file plus the
offset inside the split. The per-split counts are a small aggregate (one row per
split), joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.plans.workspace import broadcast_if_small, stored


def _tagged(reader, path: str, by_source_folder: bool) -> DataFrame:
    """Lines with the file and the input split that each comes from."""
    reader = reader.option("lineSep", "\n")
    if by_source_folder:
        raw, name = reader.schema("value STRING, source_file STRING").text(path), F.col("source_file")
    else:
        raw, name = reader.text(path), F.col("_metadata.file_name")
    return raw.select(
        F.col("value").alias("line"),
        name.alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``source_file, line_no, line`` for lines tagged with their split, and a stored table with a
    row for every split: the path of its file, ``_path``, and a few numbers."""
    tagged = tagged.withColumn("_seq", F.monotonically_increasing_id())
    splits = tagged.groupBy("_path", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    splits = stored(splits, "line-splits")
    order = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(order), F.lit(0)) - F.col("_first") + 1
    starts = stored(splits.select("_path", "_block", before.alias("_start")), "line-starts")
    lines = tagged.join(broadcast_if_small(starts), ["_path", "_block"])
    return lines.select("source_file", (F.col("_start") + F.col("_seq")).cast("int").alias("line_no"), "line"), splits


def read_lines(spark: SparkSession, path: str, by_source_folder: bool = False) -> DataFrame:
    """``source_file, line_no, line`` for every line of the text files under ``path``.

    ``source_file`` is the file's own name, or with ``by_source_folder`` the
    ``source_file=<name>`` folder the file sits in (read as text, never as a number).
    """
    return number_lines(_tagged(spark.read, path, by_source_folder))[0]


def stream_lines(spark: SparkSession, path: str, by_source_folder: bool = False) -> DataFrame:
    """The lines of the files under ``path`` and of those added later, as a stream whose batches
    ``number_lines`` takes."""
    return _tagged(spark.readStream, path, by_source_folder)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """``line_id, source_file, line_no, line``. The id, ``<source_file>:<line_no>``, is the same
    in every run and unique as long as no two files share a name."""
    return lines.select(F.concat_ws(":", "source_file", "line_no").alias("line_id"), "source_file", "line_no", "line")
