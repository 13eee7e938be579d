"""12-hour clock text to the 24-hour clock text the incident codes are built from.

The rule is textual, not a time conversion, because the exact text feeds the time
hash: a ``PM`` hour other than 12 gets 12 added; an hour of 12 that is not marked
exactly ``PM`` becomes ``0`` (so midnight loses its padding); every other hour keeps
its own text. Any marker other than exactly ``PM`` counts as AM and hours are not
range-checked, so ``'13:05:00 PM'`` gives ``'25:05:00'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_24h_text(hour_text: Column, hour: Column, minute: Column, second: Column, marker: Column) -> Column:
    """24-hour clock text from the pieces of a 12-hour clock.

    ``hour`` is the integer value of ``hour_text``. The sum wraps at 32 bits, so an absurd
    hour near that limit turns negative.
    """
    tail = F.concat(F.lit(":"), minute, F.lit(":"), second)
    pm = marker == F.lit("PM")
    later = F.pmod(hour.cast("bigint") + 12 + 2**31, F.lit(2**32)) - 2**31
    return (
        F.when(pm & (hour != 12), F.concat(later.cast("string"), tail))
        .when(~pm & (hour == 12), F.concat(F.lit("0"), tail))
        .otherwise(F.concat(hour_text, tail))
    )
