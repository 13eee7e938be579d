"""How lossy the text codes are: shared codes and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_collisions(df: DataFrame, code: str, text: str) -> DataFrame:
    """One row per ``code`` shared by two or more distinct ``text`` values:
    ``code, n_texts, texts (sorted by code point), n_incidents``.

    Counting ``(code, text)`` pairs first keeps the second aggregate's lists to the
    distinct texts of one code, never the incidents behind them.
    """
    pairs = df.groupBy(code, text).agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy(code)
        .agg(
            F.count(F.lit(1)).alias("n_texts"),
            F.sort_array(F.collect_list(text)).alias("texts"),
            F.sum("_n").alias("n_incidents"),
        )
        .where(F.col("n_texts") >= 2)
    )


def approx_distinct_times(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``distinct_times, distinct_time_codes``: HyperLogLog++ estimates of the distinct
    clock texts and distinct time codes, with relative standard deviation ``rsd``."""
    return df.agg(
        F.approx_count_distinct("time_of_day", rsd).alias("distinct_times"),
        F.approx_count_distinct("time_code", rsd).alias("distinct_time_codes"),
    )
