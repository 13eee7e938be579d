"""Tables published together as versions that readers can rely on.

``publish`` writes all tables of a version into a new folder and only then lists the version,
by adding one small file. Readers look up that list, so they find complete versions only, and
go on reading an older one while the next is written. What a failed run leaves behind is not
listed. One job at a time may publish to a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.workspace import path_exists

LISTED = "version INT, folder STRING"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """``version, folder`` of every complete version under ``root``."""
    listed = f"{root}/published"
    return spark.read.schema(LISTED).parquet(listed) if path_exists(spark, listed) else spark.createDataFrame([], LISTED)


def current_version(spark: SparkSession, root: str) -> int | None:
    """The version that readers get unless they ask for another; None if there is none yet."""
    return versions(spark, root).agg(F.max("version")).first()[0]


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> int:
    """Write ``tables`` as the next version under ``root`` and direct readers to it."""
    version, folder = (current_version(spark, root) or 0) + 1, uuid.uuid4().hex
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{root}/{folder}/{name}")
    spark.createDataFrame([(version, folder)], LISTED).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return version


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """A table of one version, by default the current one."""
    wanted = current_version(spark, root) if version is None else version
    found = versions(spark, root).where(F.col("version") == F.lit(wanted)).first()
    if not found:
        raise LookupError(f"no version {wanted} under {root}")
    return spark.read.parquet(f"{root}/{found['folder']}/{table}")
