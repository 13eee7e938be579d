"""Squared distances to literal centres, as SQL expression text.

Centres are small, bounded lists (k per model) that live on the driver between
k-means passes, so they are inlined as literals: the expressions are plain
projections that need no join and no shuffle. Squared distances are summed term by
term in feature order, in doubles, with no square root.

The expressions are built as SQL text and parsed once per projection. Assembling
them node by node from Column objects costs one call into the JVM per node, which
for tens of centres dominated the time of a k-means pass.
"""

from __future__ import annotations

from collections.abc import Sequence

Center = tuple[int, Sequence[float]]


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """A double as SQL text that parses back to exactly the same value."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def sq_distance_sql(features: Sequence[str], center: Sequence[float]) -> str:
    """Squared distance from the columns ``features`` to one literal centre."""
    terms = []
    for name, value in zip(features, center, strict=True):
        diff = f"({quote(name)} - {sql_double(value)})"
        terms.append(f"{diff} * {diff}")
    out = terms[0]
    for t in terms[1:]:
        out = f"({out}) + {t}"
    return out


def distance_to_own_sql(features: Sequence[str], label: str, centers: Sequence[Center]) -> str:
    """Squared distance from the row to the centre whose id is in column ``label``."""
    arms = " ".join(f"WHEN {quote(label)} = {int(cid)} THEN {sq_distance_sql(features, coords)}" for cid, coords in centers)
    return f"CASE {arms} END"
