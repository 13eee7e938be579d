"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` is one statement over the tables, registered as views under
their own names. Files include shared steps with marker comments, each expanding to
CTEs:

* ``/*PARSE*/``: ``parsed`` (every line of a CTE ``src_lines(id, line, ...)`` that the
  file defines first, with ``status`` and incident columns), ``incidents`` and
  ``points`` (incidents with their three codes);
* ``/*SEEDS*/``: ``seeds`` (the first ten points in MD5 draw order) and
  ``model_seeds``;
* ``/*ONE_STEP*/``: ``labelled`` (points against the seeds) and ``one_step``
  (one centroid update);
* ``/*CONVERGED*/``: a recursive ``iter`` of passes per model until the shift is at
  most 0.1 or 20 passes, with ``final_centroids`` and ``final_labels``;
* ``/*ASSIGN*/``: ``set_labels``, ``set_weights`` and ``set_updates`` over the given
  centroid sets;
* ``/*MODES*/``: the most frequent category, clock text and area per cluster of a
  CTE ``mode_input``.

The SQL is written independently of the Spark code, so the two can be compared.
"""

from __future__ import annotations

from importlib import resources

MARKERS = {"/*PARSE*/": "_parse_ctes.sql", "/*SEEDS*/": "_seed_ctes.sql", "/*ASSIGN*/": "_assign_ctes.sql", "/*CONVERGED*/": "_converged_ctes.sql", "/*ONE_STEP*/": "_one_step_ctes.sql", "/*MODES*/": "_mode_ctes.sql"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def expand(sql: str) -> str:
    """Replace the marker comments with the shared CTE text."""
    for marker, fname in MARKERS.items():
        if marker in sql:
            sql = sql.replace(marker, _text(fname).strip())
    return sql


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every reference statement in this folder."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[: -len(".sql")]] = expand(entry.read_text(encoding="utf-8"))
    return out
