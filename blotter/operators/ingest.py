"""Cleaning raw extract lines into typed incidents.

A line reads ``<date> hh:mm:ss <AM|PM>,category,premise,area``. Parsing is a single
projection of built-in expressions, so it runs inside the scan's codegen stage and
needs no shuffle; the counts that open the report are one aggregate over the same
projection.

Rules, in order:

* Fields: trailing commas are dropped, then every comma splits (quotes mean
  nothing). Anything but four fields is *incomplete*.
* A four-field line is *malformed* unless field 0, split on single spaces (trailing
  empty pieces dropped), has at least three pieces; its second piece, split likewise
  on ``':'``, has at least three parts h, m, s; h and field 3 are ASCII digits with an
  optional sign that fit a 32-bit integer; and the category (field 1) is not empty.
* Everything else is an incident: 24-hour clock text (see ``to_24h_text``), the
  category verbatim and the integer area. The date and the premise are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import int_or_null, split_trimmed, to_24h_text

OK = "ok"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"

INCIDENT_COLUMNS = ("time_of_day", "category", "area")


def field_columns(line: Column) -> dict[str, Column]:
    """The four field texts of a line, null unless it has exactly four fields."""
    fields = split_trimmed(line, ",")
    four = F.size(fields) == 4
    return {f"f{i}": F.when(four, F.get(fields, i)) for i in range(4)} | {"_n_fields": F.size(fields)}


def with_parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` plus ``status`` (``'ok'``, ``'incomplete'`` or ``'malformed'``) and the
    incident columns, which are null unless the status is ``'ok'``.

    Each split is computed once, in its own projection, and later steps refer to its
    result. Writing the rules as one nested expression would repeat every split in
    every rule that reads it, and the generated code would grow past what the JVM
    compiles to native code.
    """
    s = lines.withColumn("_fields", split_trimmed(F.col(line_col), ","))
    s = s.withColumns(
        {
            "_n_fields": F.size("_fields"),
            "_stamp": F.get("_fields", 0),
            "_category": F.get("_fields", 1),
            "_area_text": F.get("_fields", 3),
        }
    )
    s = s.withColumn("_pieces", split_trimmed(F.col("_stamp"), " "))
    s = s.withColumns(
        {"_n_pieces": F.size("_pieces"), "_clock": F.get("_pieces", 1), "_marker": F.get("_pieces", 2)}
    )
    s = s.withColumn("_parts", split_trimmed(F.col("_clock"), ":"))
    s = s.withColumns(
        {
            "_n_parts": F.size("_parts"),
            "_h": F.get("_parts", 0),
            "_m": F.get("_parts", 1),
            "_s": F.get("_parts", 2),
        }
    )
    s = s.withColumns({"_hour": int_or_null(F.col("_h")), "_area": int_or_null(F.col("_area_text"))})
    complete = F.coalesce(F.col("_n_fields") == 4, F.lit(False))
    well_formed = (
        (F.col("_n_pieces") >= 3)
        & (F.col("_n_parts") >= 3)
        & F.col("_hour").isNotNull()
        & F.col("_area").isNotNull()
        & (F.length("_category") > 0)
    )
    s = s.withColumn(
        "status",
        F.when(complete & F.coalesce(well_formed, F.lit(False)), F.lit(OK))
        .when(complete, F.lit(MALFORMED))
        .otherwise(F.lit(INCOMPLETE)),
    )
    good = F.col("status") == OK
    s = s.withColumns(
        {
            "time_of_day": F.when(
                good, to_24h_text(F.col("_h"), F.col("_hour"), F.col("_m"), F.col("_s"), F.col("_marker"))
            ),
            "category": F.when(good, F.col("_category")),
            "area": F.when(good, F.col("_area")),
        }
    )
    return s.drop(*[c for c in s.columns if c.startswith("_") and c not in lines.columns])


def drop_incomplete(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Lines with exactly four fields, as ``id_col, f0, f1, f2, f3`` texts unchanged."""
    cols = field_columns(F.col(line_col))
    return (
        lines.select(F.col(id_col), *[c.alias(n) for n, c in cols.items()])
        .where(F.col("_n_fields") == 4)
        .drop("_n_fields")
    )


def parse_incidents(
    lines: DataFrame,
    id_col: str = "line_id",
    line_col: str = "line",
    on_malformed: str = "drop",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed incidents ``id_col, time_of_day, category, area`` (plus ``keep`` columns).

    ``on_malformed='drop'`` drops incomplete and malformed lines. ``'error'`` still drops
    incomplete lines silently but makes the job fail on the first malformed one, with
    its id in the message; since nothing is committed by a failed write, no output is
    left behind.
    """
    if on_malformed not in ("drop", "error"):
        raise ValueError(f"on_malformed must be 'drop' or 'error', not {on_malformed!r}")
    parsed = with_parse(lines, line_col)
    keep_row = F.col("status") == OK
    if on_malformed == "error":
        failure = F.raise_error(F.concat(F.lit(f"malformed incident line, {id_col}="), F.col(id_col).cast("string")))
        keep_row = F.when(F.col("status") == MALFORMED, failure.cast("boolean")).otherwise(keep_row)
    return kept_incidents(parsed, id_col, *keep, keep_row=keep_row)


def kept_incidents(parsed: DataFrame, *columns: str, keep_row: Column | None = None) -> DataFrame:
    """``columns`` and the typed incident of every line that ``with_parse`` found to be one."""
    # Zero or one incident per line, as a generator rather than a filter: a filter
    # would be pushed below the parse with every step inlined into its predicate,
    # while filters on pass-through columns such as the id still reach the scan.
    keep_row = F.col("status") == OK if keep_row is None else keep_row
    incident = F.named_struct(*[x for c in INCIDENT_COLUMNS for x in (F.lit(c), F.col(c))])
    return parsed.select(*columns, F.inline(F.when(keep_row, F.array(incident))))


def malformed_lines(
    lines: DataFrame,
    id_col: str = "line_id",
    line_col: str = "line",
    keep: tuple[str, ...] = ("source_file", "line_no"),
) -> DataFrame:
    """Every line the parser drops, unchanged, with ``reason`` 'incomplete' or 'malformed'."""
    parsed = with_parse(lines, line_col)
    dropped = F.named_struct(F.lit("reason"), F.col("status"))
    return parsed.select(id_col, *keep, line_col, F.inline(F.when(F.col("status") != OK, F.array(dropped))))


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """``records_read, records_dropped, records_kept`` over a ``with_parse`` result."""
    return parsed.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("status") != OK).alias("records_dropped"),
        F.count_if(F.col("status") == OK).alias("records_kept"),
    )


def ingest_counts_by(parsed: DataFrame, key: str = "source_file") -> DataFrame:
    """Per ``key``: lines read, incomplete, malformed and kept. A hot key is combined
    map-side first, so a file holding most lines costs one row per task in the shuffle."""
    return parsed.groupBy(key).agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("status") == INCOMPLETE).alias("records_incomplete"),
        F.count_if(F.col("status") == MALFORMED).alias("records_malformed"),
        F.count_if(F.col("status") == OK).alias("records_kept"),
    )


def clock_12_text(line: Column) -> Column:
    """The 12-hour clock and marker of a line, joined by one space, e.g. ``'12:05:09 AM'``."""
    pieces = split_trimmed(F.get(split_trimmed(line, ","), 0), " ")
    return F.concat_ws(" ", F.get(pieces, 1), F.get(pieces, 2))


def incident_date(line: Column) -> Column:
    """The date before a line's first blank or comma, written MM/dd/yyyy; null if there is no
    such day."""
    text = F.regexp_extract(line, r"^([0-9]{2}/[0-9]{2}/[0-9]{4})(?:[ ,]|\z)", 1)
    iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return F.when(~text.endswith("/0000"), iso.try_cast("date"))


def late_arrivals(messages: DataFrame, days: int = 2) -> DataFrame:
    """``day, n, n_late`` from ``feed_offset, arrived_at, line``: messages by calendar day of
    arrival, and those whose incident happened ``days`` or more calendar days earlier.

    A message counts once per offset. Its incident date is what stands before the line's first
    blank or comma, as MM/dd/yyyy; messages without a date that exists are left out."""
    dated = messages.select("feed_offset", F.to_date("arrived_at").alias("day"), incident_date(F.col("line")).alias("happened"))
    dated = dated.where(F.col("happened").isNotNull() & F.col("day").isNotNull())
    late = F.count_if(F.date_diff("day", "happened") >= days)
    return dated.dropDuplicates(["feed_offset"]).groupBy("day").agg(F.count("*").alias("n"), late.alias("n_late"))
