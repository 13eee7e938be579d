"""The unscaled three-number point of an incident.

``time_code`` is the shift-xor hash of the clock text, ``category_code`` the signed
byte sum of the category and ``area_code`` the area as a double. All three are whole
numbers below 2^31 in magnitude, which lets k-means sum them exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import shift_xor_hash, signed_byte_sum

FEATURES = ("time_code", "category_code", "area_code")


def build_features(incidents: DataFrame) -> DataFrame:
    """``incidents`` plus ``time_code, category_code, area_code``."""
    return incidents.withColumns(
        {
            "time_code": shift_xor_hash(F.col("time_of_day")),
            "category_code": signed_byte_sum(F.col("category")),
            "area_code": F.col("area").cast("double"),
        }
    )
