"""Output folders for jobs that write and read back.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``, so
every executor sees them and they outlive a lost executor. Each run takes a fresh,
uniquely named folder, so a rerun never meets the output of an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers and a path that may be sent to every executor: tens of megabytes.
MAX_BROADCAST_ROWS = 100_000


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error if none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path ``<checkpoint dir>/blotter/<name>-<unique id>`` (not yet created)."""
    return f"{shared_root(spark)}/blotter/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder of this name exists in its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table and read back, for results that several steps read."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast unless it has too many; Spark then
    joins it by shuffling, with the same result."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
