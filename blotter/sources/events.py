"""Rendering a generic event table as incident lines.

Each event becomes ``MM/dd/yyyy hh:mm:ss AM|PM,<event_type>,x,<area>`` with
``area = user_id % 77 + 1``, left empty for every fiftieth event id so that the
incident jobs see some incomplete lines. A null timestamp, type or user gives an
empty field. The rendering is one projection over the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of community areas the user ids are folded onto.
AREA_COUNT = 77
# Every event id divisible by this gets an empty area field.
EMPTY_AREA_EVERY = 50


def render_event_lines(events: DataFrame) -> DataFrame:
    """``row_id, line`` for every event row (repeated ids each give a row)."""
    # Built from the stored fields: date_format would pass a time through the session's zone.
    two = lambda n: F.lpad(n.cast("string"), 2, "0")
    hour = F.hour("ts")
    clock = F.concat_ws(":", two((hour + 11) % 12 + 1), two(F.minute("ts")), two(F.second("ts")))
    half = F.when(hour < 12, "AM").otherwise("PM")
    day = F.date_format(F.to_date("ts"), "MM/dd/yyyy")
    stamp = F.when(F.col("ts").isNotNull(), F.concat_ws(" ", day, clock, half)).otherwise("")
    kind = F.coalesce(F.col("event_type"), F.lit(""))
    area = F.when(
        F.col("event_id") % EMPTY_AREA_EVERY != 0,
        (F.col("user_id") % AREA_COUNT + 1).cast("string"),
    )
    line = F.concat_ws(",", stamp, kind, F.lit("x"), F.coalesce(area, F.lit("")))
    return events.select(F.col("event_id").alias("row_id"), line.alias("line"))
