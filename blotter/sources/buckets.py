"""Tables laid out by a key, so that joining them by it moves no rows.

Both sides of a join have to be saved with the same key and number of buckets. A table is
known to the session's catalogue by its name; a session that doesn't know it yet can open it
from its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.geometry import quote


def save_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Save ``df`` as a new table in the new folder ``path``, one sorted file per bucket."""
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)


def open_bucketed(spark: SparkSession, table: str, path: str, schema: str, key: str, buckets: int) -> DataFrame:
    """A table that another session saved in ``path``; ``schema`` names its columns."""
    place = path.replace("'", "\\'")
    clustered = f"CLUSTERED BY ({quote(key)}) SORTED BY ({quote(key)}) INTO {int(buckets)} BUCKETS"
    spark.sql(f"CREATE TABLE {quote(table)} ({schema}) USING parquet {clustered} LOCATION '{place}'")
    return spark.table(table)


def with_stored_labels(incidents: DataFrame, labels: DataFrame, key: str = "line_id") -> DataFrame:
    """Every incident with its stored ``cluster_id``, null where there is none. Neither table is
    shuffled if both are bucketed alike by ``key``."""
    return incidents.join(labels.select(key, "cluster_id").hint("merge"), key, "left")
