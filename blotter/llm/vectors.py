"""Vectors as whole numbers, for results that don't depend on how rows are dealt out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, *carry: str) -> DataFrame:
    """``carry..., x``: ``embedding`` times ``scale``, rounded down. Vectors that are null, empty
    or hold null or non-finite entries are left out."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    return vectors.where(usable & (F.size("embedding") > 0)).select(*carry, whole.alias("x"))


def common_dimension(rows: DataFrame) -> tuple[int, int]:
    """The commonest size of ``x`` (ties to the smaller) and its number of rows; zeros if there
    are none."""
    sizes = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return (int(sizes["d"]), int(sizes["count"])) if sizes else (0, 0)


def matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Lists of one size as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
