"""Doubles as the shortest decimal text that reads back as the same double.

Magnitudes of at least 10^7 or below 10^-3 (except 0) are written as
``d.ddd...E<exp>``, others plainly with at least one decimal, e.g. ``9.241528934242424E8``,
``379.0``, ``-1.5E9``. Spark's own cast to text uses the JVM's formatting, which on
some runtimes prints a few values with more digits than needed; Python's ``repr`` is
shortest by construction, so the layout is applied to its digits, in Arrow batches.

The formatter is built as a closure over standard-library modules only, so it is
shipped to Python workers by value and works whether or not this package is
installed where the workers run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _make_formatter():
    import decimal
    import math

    def shortest_text(value):
        if value is None:
            return None
        value = float(value)
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "Infinity" if value > 0 else "-Infinity"
        if value == 0:
            return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
        if 1e-3 <= abs(value) < 1e7:
            return repr(value)
        sign, digits, exponent = decimal.Decimal(repr(value)).as_tuple()
        text = "".join(map(str, digits)).rstrip("0") or "0"
        power = exponent + len(digits) - 1
        return ("-" if sign else "") + text[0] + "." + (text[1:] or "0") + "E" + str(power)

    return shortest_text


shortest_text = _make_formatter()
shortest_text.__doc__ = "One double as shortest round-trip text in the layout above."


def double_text(col: Column | str) -> Column:
    """Column of doubles as shortest round-trip text, formatted in Arrow batches."""
    import pandas as pd

    fmt = _make_formatter()

    def batch(values):
        return values.map(lambda v: None if v is None else fmt(v))

    # Series in, Series out: a scalar pandas UDF over Arrow batches. Nulls reach pandas
    # as NaN, so they are kept null on the Spark side.
    batch.__annotations__ = {"values": pd.Series, "return": pd.Series}
    value = F.col(col) if isinstance(col, str) else col
    return F.when(value.isNotNull(), F.pandas_udf(batch, "string")(value))
