"""Column expressions for splitting delimited text the way the incident extracts expect.

The extracts are not CSV: quotes carry no meaning, every delimiter splits, and empty
pieces at the end of a text vanish before pieces are counted (the behaviour of
``String.split`` on the JVM). Spark's ``split`` keeps trailing empty pieces, so the
trailing delimiters are stripped first. ``\\z`` anchors at the very end of the text,
so a stray carriage return or other line terminator before the end is kept as text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a signed decimal integer in ASCII digits; the range is checked by the cast.
# ``\z`` rather than ``$``, which would also accept a trailing line terminator.
INT_TEXT = r"^[+-]?[0-9]+\z"


def split_trimmed(text: Column, sep: str) -> Column:
    """Split ``text`` on every ``sep``, a single character, after dropping the trailing run of it."""
    return F.split(F.rtrim(text, F.lit(sep)), re.escape(sep), -1)


def int_or_null(text: Column) -> Column:
    """The 32-bit integer value of ``text``, or null unless it is ASCII digits with an
    optional sign that fit the range. Spark's own cast also accepts padded text such
    as ``' 8'``, which the extracts treat as malformed, hence the pattern check."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))
