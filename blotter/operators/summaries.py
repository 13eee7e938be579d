"""Frequent values of any period from small summaries of its days.

A day's summary holds its number of incidents and, for each feature, a sketch of the values
that occur often. A sketch has a fixed size, whatever the day brings, and sketches can be
combined: the estimates for a month then come from its days' summaries alone. An estimate is
never too small, and too large by at most 3.5 / 2048 of the period's incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARISED = ("category", "time_of_day", "area")
#: Values that a sketch tracks.
TRACKED = 1000


def summarise_days(incidents: DataFrame) -> DataFrame:
    """``day, n`` and a sketch per feature, from ``day`` and the features of incidents."""
    sketches = (F.expr(f"approx_top_k_accumulate(CAST({c} AS STRING), {TRACKED})").alias(c) for c in SUMMARISED)
    return incidents.groupBy("day").agg(F.count("*").alias("n"), *sketches)


def frequent_values(summaries: DataFrame, share: float = 0.015) -> DataFrame:
    """``month, feature, value, n_estimate, n_month``: the values that hold an estimated ``share``
    of a month's incidents, from the summaries of its days."""
    combined = (F.expr(f"approx_top_k_combine({c}, {TRACKED})").alias(c) for c in SUMMARISED)
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("n").alias("n_month"), *combined)
    top = ", ".join(f"'{c}', approx_top_k_estimate({c}, {TRACKED})" for c in SUMMARISED)
    found = months.select("month", "n_month", F.expr(f"explode(map({top})) AS (feature, found)"))
    return found.select("month", "feature", "n_month", F.inline("found")).select(
        "month", "feature", F.col("item").alias("value"), F.col("count").alias("n_estimate"), "n_month"
    ).where(F.col("n_estimate") >= share * F.col("n_month"))
