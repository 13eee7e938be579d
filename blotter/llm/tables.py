"""Intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.workspace import new_run_folder

#: Rows of a few numbers that may be sent to every executor: some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table under the cluster's shared folder and read back: it is
    computed once, and a lost executor costs no recomputation of what led to it."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df``, a stored table of narrow rows, marked for broadcast if its row count allows;
    otherwise Spark joins it by shuffling. The result is the same."""
    return F.broadcast(df) if df.count() <= max_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
