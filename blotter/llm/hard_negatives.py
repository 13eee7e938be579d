"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole-number vectors. The search is exact and shares its lists:
anchors are clustered by direction, and for a cluster every candidate has one upper bound, its
length times the cosine of its angle to the cluster's centre less the widest angle of a member.
A cluster sorts the candidates by that bound once. Each member walks the list from the top
and stops where the bound, times its own length, falls below what it still needs.

Spark deals the candidates out to cells and the anchors, cluster by cluster, to blocks, all of
bounded size, and joins each cell with each block; a cluster or a vector may hold any share of
the rows. What the cells find is merged by score.

Rows with a null id or label, or with a vector that is null, empty, holds null or non-finite
entries or has another dimension than most, take no part. Rows that repeat an id are one row,
the one with the smallest label and vector. Equal scores go by id. Without anchors or partners
the result is empty.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tables import stored
from blotter.llm.vectors import common_dimension, matrix, whole_vectors

#: Numbers in a cell of candidates and in a block of anchors: 8 and 32 megabytes.
CELL_VALUES = 1_000_000
BLOCK_VALUES = 4_000_000
#: Anchors that the clusters are learned from.
FIT_ANCHORS = 20_000
ANY = 2**63 - 1
FOUND = "anchor_id long, target long, target_score long, vec_id long, score long"


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]


def cluster_directions(x: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Unit centres of up to ``clusters`` groups of similar direction."""
    points = _unit(x)
    centres = points[np.random.default_rng(5).permutation(len(points))[:clusters]]
    for _ in range(steps):
        home = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres = np.where(sums.any(axis=1)[:, None], _unit(sums), centres)
    return centres


@dataclass
class Wanted:
    """The ``k`` best rows of an anchor with scores from ``low`` to ``high``; ``target`` and
    ``target_score`` say what for."""

    target: int
    target_score: int
    low: int
    high: int
    k: int
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def need(self) -> int:
        """The least score that can still change the result."""
        return max(self.low, int(self.scores[-1])) if len(self.ids) == self.k else self.low

    def take(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.need) & (scores <= self.high)
        if fits.any():
            ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
            best = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[best], scores[best]


def walk_lists(members: np.ndarray, wanted: list[list[Wanted]], candidates: np.ndarray, partners) -> int:
    """Fill ``wanted``, one list per member of a cluster, from one shared list of candidates.

    ``partners(member, rows)`` gives the ids of these candidates and which of them may be
    taken. Returns how many scores were computed."""
    lengths, sizes = np.linalg.norm(members, axis=1), np.linalg.norm(candidates, axis=1)
    directions = _unit(members)
    centre = _unit(directions.sum(axis=0)[None, :])[0]
    widest = np.arccos(np.clip(directions[lengths > 0] @ centre, -1, 1)).max(initial=0)
    angles = np.arccos(np.clip(_unit(candidates) @ centre, -1, 1))
    bounds = sizes * np.cos(np.maximum(angles - widest, 0))
    order = np.argsort(-bounds)
    # Room for the rounding of lengths and angles.
    bounds = bounds[order] + 1e-7 * sizes.max(initial=0)
    walking, at, step, scored = list(range(len(members))), 0, 256, 0
    while walking and at < len(order):
        rows = order[at : at + step]
        part = candidates[rows]
        for member, scores in zip(walking, members[walking] @ part.T):
            ids, allowed = partners(member, rows)
            ids, scores = ids[allowed], scores[allowed].astype(np.int64)
            for want in wanted[member]:
                want.take(ids, scores)
        scored += len(walking) * len(rows)
        at, step = at + step, 2 * step
        if at < len(order):
            walking = [m for m in walking if lengths[m] * bounds[at] >= min(w.need for w in wanted[m])]
    return scored


def _exact(x: np.ndarray) -> np.ndarray:
    """As doubles, whose products are quicker, if all inner products are exact in them."""
    return x.astype(np.float64) if (x.astype(float) ** 2).sum(axis=1).max(initial=0) < 2**53 else x


def _search(rows: DataFrame, anchors: DataFrame, dimension: int, cells: int, blocks: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for every anchor and each of its ``windows`` (target, low, high): those
    of the anchor's label, or those of others."""

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            both = _exact(np.vstack([matrix(left.column("x"), dimension), matrix(right.column("x"), dimension)]))
            members, candidates = both[: left.num_rows], both[left.num_rows :]
            ids, labels = (right.column(c).to_numpy() for c in ("vec_id", "label"))
            own, own_labels, clusters = (left.column(c).to_numpy() for c in ("vec_id", "label", "cluster"))
            windows = left.column("windows").to_pylist()
            for cluster in np.unique(clusters):
                at = np.flatnonzero(clusters == cluster)
                wanted = [[Wanted(**w, k=k) for w in windows[i]] for i in at]

                def partners(member, chosen, at=at):
                    i = at[member]
                    return ids[chosen], ((labels[chosen] == own_labels[i]) == same) & (ids[chosen] != own[i])

                walk_lists(members[at], wanted, candidates, partners)
                found += [(own[i], w.target, w.target_score, v, s) for i, ws in zip(at, wanted) for w in ws for v, s in zip(w.ids, w.scores)]
        columns = np.array(found, np.int64).reshape(-1, 5).T
        return pa.table(dict(zip(("anchor_id", "target", "target_score", "vec_id", "score"), columns)))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("cell", F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int")).withColumn("block", every(blocks))
    asked = anchors.withColumn("cell", every(cells))
    key = ["block", "cell"]
    found = asked.groupBy(key).cogroup(dealt.groupBy(key)).applyInArrow(meet, FOUND)
    best = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    clusters: int = 64,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``. The positives of an anchor are its best other
    rows of the same label; for each of them come the best rows of other labels whose score is
    within ``percent`` of the positive's. Vectors are scaled and rounded down first."""
    spark = vectors.sparkSession
    usable = whole_vectors(vectors.where("vec_id is not null and label is not null"), scale, "vec_id", "label")
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
    rows = stored(once.select(F.col("vec_id").cast("long"), F.col("row.label").cast("long").alias("label"), "row.x"), "candidates")
    d, n = common_dimension(rows)
    rows = rows.where(F.size("x") == d)
    anchors = rows.where(is_anchor)
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ANCHORS).select("x").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    centres = cluster_directions(matrix(sample.column("x"), d), clusters)

    def clustered(batches):
        for batch in batches:
            home = (matrix(batch.column("x"), d) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32())], [*batch.schema.names, "cluster"])

    anchors = stored(anchors.mapInArrow(clustered, "vec_id long, label long, x array<long>, cluster int"), "anchors")
    # One row per cluster: where its anchors start when clusters stand in a row.
    sizes = anchors.groupBy("cluster").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(sizes.withColumn("start", F.coalesce(before, F.lit(0))))
    per_block = max(1, BLOCK_VALUES // d)
    place = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    anchors = anchors.join(starts, "cluster").withColumn("block", F.floor(place / per_block).cast("int")).drop("start", "size")
    shape = d, -(-n * d // CELL_VALUES), -(-anchors.count() // per_block)

    window = "named_struct('target', {}, 'target_score', {}, 'low', {}, 'high', {})"
    everything = F.expr(f"array({window.format('0L', '0L', f'-{ANY}L', f'{ANY}L')})")
    found = stored(_search(rows, anchors.withColumn("windows", everything), *shape, positives, True), "positives")
    # A negative score has no window, as a share of it is more than the score itself.
    low, high = f"(score * {percent[0]} + 99) div 100", f"score * {percent[1]} div 100"
    near = F.collect_list(F.expr(window.format("vec_id", "score", low, high)))
    windows = found.where("score >= 0").groupBy("anchor_id").agg(near.alias("windows"))
    asked = anchors.join(windows, anchors.vec_id == windows.anchor_id).drop("anchor_id")
    best = _search(rows, asked, *shape, negatives, False)
    return best.select(
        "anchor_id",
        F.col("target").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("target_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
