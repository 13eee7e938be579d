"""Reading the Parquet tables the jobs run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_TABLE = "incident_lines"
FEED_TABLE = "incident_feed"
CENTROID_SETS_TABLE = "centroid_sets"
FEATURE_POINTS_TABLE = "feature_points"
EVENTS_TABLE = "events"
EMBEDDINGS_TABLE = "embeddings"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))
