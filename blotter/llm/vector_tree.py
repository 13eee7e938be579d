"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under the leaf it
descends to. A query visits leaves best bin first: a priority queue holds the branches not
taken, nearest centre first. How many leaves it visits is calibrated on sample queries,
whose true neighbours are known, until they find the wanted share of them; it goes on until
they hold enough rows. Leaves meet their queries in Spark, cut into cells of bounded size, so a
leaf may hold any share of the rows. A query's most promising leaves come first: from the
others only rows nearer than what those gave are returned.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tables import stored

CELL_ROWS = 20_000
CELL_QUERIES = 5_000
#: Rows that a query's first leaves hold, for each neighbour wanted.
FIRST_ROWS = 20


@dataclass
class Node:
    """Children with their centres; a node without children is the leaf ``leaf``."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


@dataclass
class VectorTree:
    root: Node
    dimension: int
    leaves: int
    visits: int = 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector descends to."""
        out = np.empty(len(vectors), np.int32)
        open_nodes = [(self.root, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not node.children:
                out[rows] = node.leaf
                continue
            nearest = _distances(vectors[rows], node.centres).argmin(axis=1)
            open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(node.children) if (nearest == i).any()]
        return out

    def leaves_by_promise(self, query: np.ndarray, most: int) -> list[int]:
        """Up to ``most`` leaves in the order a best-bin-first search reaches them."""
        found: list[int] = []
        bins = [(0.0, 0, self.root)]
        pushed = 0
        while bins and len(found) < most:
            _, _, node = heapq.heappop(bins)
            while node.children:
                far = _distances(query[None, :], node.centres)[0]
                best = int(far.argmin())
                for i, child in enumerate(node.children):
                    if i != best:
                        pushed += 1
                        heapq.heappush(bins, (float(far[i]), pushed, child))
                node = node.children[best]
            found.append(node.leaf)
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances by matrix product: quick, right to about 1e-15 of the lengths."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)


def _valid_rows(column, dimension: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, vectors)`` of the vectors that can be compared: not null, finite in every
    component, not all zero, and of the given dimension (default: the commonest)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False), nan=0).astype(np.int64)
    if dimension is None:
        counts = np.bincount(sizes[sizes > 0], minlength=1) if len(sizes) else np.zeros(1, int)
        dimension = int(counts.argmax())
    at = np.flatnonzero((sizes == dimension) & (dimension > 0))
    if not len(at):
        return at, np.empty((0, dimension))
    flat = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(at), dimension)
    good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    return at[good], vectors[good]


def fit_tree(
    vectors: DataFrame, k: int = 10, recall: float = 0.985, fit_rows: int = 20_000, branches: int = 12, leaf_rows: int = 120
) -> VectorTree | None:
    """Fit on the ``fit_rows`` first rows of ``vec_id, embedding`` by a hash of their id, which
    bounds what reaches the driver. None if no vector is valid."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).select("embedding").toArrow()
    _, sample = _valid_rows(rows.column("embedding"))
    if not len(sample):
        return None
    random = np.random.default_rng(7)
    leaves = 0

    def grow(part: np.ndarray) -> Node:
        nonlocal leaves
        if len(part) > leaf_rows:
            centres = _k_means(part, branches, random)
            nearest = _distances(part, centres).argmin(axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                return Node(centres=centres[used], children=[grow(part[nearest == i]) for i in used])
        leaves += 1
        return Node(leaf=leaves - 1)

    tree = VectorTree(grow(sample), sample.shape[1], 0)
    tree.leaves = leaves
    tree.visits = _calibrate(tree, sample, k, recall)
    return tree


def _k_means(points: np.ndarray, k: int, random: np.random.Generator, steps: int = 8) -> np.ndarray:
    centres = np.unique(points[random.choice(len(points), min(k, len(points)), replace=False)], axis=0)
    for _ in range(steps):
        nearest = _distances(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _calibrate(tree: VectorTree, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """The fewest leaves to visit so that sample queries find the wanted share of their ``k``
    true neighbours in the sample."""
    asked = sample[:: max(1, len(sample) // queries)]
    home = tree.file(sample)
    needed = []
    for at, query in zip(range(0, len(sample), max(1, len(sample) // queries)), asked):
        far = _distances(query[None, :], sample)[0]
        far[at] = np.inf
        true = np.argpartition(far, min(k, len(far) - 1))[: min(k, max(1, len(far) - 1))]
        place = np.empty(tree.leaves, np.int64)
        order = tree.leaves_by_promise(query, tree.leaves)
        place[order] = np.arange(1, tree.leaves + 1)
        needed.append(place[home[true]])
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def nearest(vectors: DataFrame, queries: DataFrame, tree: VectorTree | None, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` nearest other
    rows of ``vectors`` that the tree finds, nearest first, ties to the smaller id.

    Both have ``vec_id, embedding``. The score is the Euclidean distance in double precision.
    Vectors that are null, zero, not finite or of another dimension take no part, neither do
    null ids. A row is never its own neighbour; rows that repeat an id are one row."""
    spark = vectors.sparkSession
    if tree is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def filed(batches, sizes):
        for batch in batches:
            at, values = _valid_rows(batch.column("embedding"), tree.dimension)
            first = np.ones(len(values), np.int32)
            if sizes is None:
                leaves = [[leaf] for leaf in tree.file(values)]
            else:
                leaves = [tree.leaves_by_promise(v, tree.leaves) for v in values]
                for i, order in enumerate(leaves):
                    rows = np.cumsum(sizes[order])
                    first[i] = 1 + np.searchsorted(rows, FIRST_ROWS * k)
                    leaves[i] = order[: max(tree.visits, 1 + int(np.searchsorted(rows, k + 1)))]
            packed = pa.array([v.tobytes() for v in values], pa.binary())
            ids = batch.column("vec_id").take(pa.array(at))
            columns = [ids, pa.array(leaves, pa.list_(pa.int32())), pa.array(first), packed]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "leaves", "first", "vector"])

    schema = "vec_id long, leaves array<int>, first int, vector binary"

    def with_leaves(df: DataFrame, sizes: np.ndarray | None) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull())
        return rows.mapInArrow(lambda batches: filed(batches, sizes), schema).dropDuplicates(["vec_id"])

    index = stored(with_leaves(vectors, None).select("vec_id", F.col("leaves")[0].alias("leaf"), "vector"), "vector-index")
    sizes = np.zeros(tree.leaves, np.int64)
    for r in index.groupBy("leaf").count().collect():
        sizes[r["leaf"]] = r["count"]
    asked = stored(with_leaves(queries, sizes), "vector-queries")

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    leaf = lambda at, n: F.explode(F.slice("leaves", at, n)).alias("leaf")
    early = asked.select("vec_id", leaf(F.lit(1), F.col("first")), "vector", F.lit(float("inf")).alias("within"))
    found = stored(ranked(_visit(index, early, k)), "first-neighbours")
    within = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("within"))
    late = asked.join(within, "vec_id", "left").where(F.size("leaves") > F.col("first"))
    late = late.select("vec_id", leaf(F.col("first") + 1, F.size("leaves")), "vector", F.coalesce("within", F.lit(float("inf"))).alias("within"))
    return ranked(found.drop("rank").union(_visit(index, late, k))).select("query_id", "rank", "vec_id", "score")


def _visit(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: from every leaf of a query up to ``k`` rows that lie ``within``
    its distance."""
    # One row for each leaf of the tree, so these are small whatever the input.
    cells = index.groupBy("leaf").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("row_cells"))
    blocks = asked.groupBy("leaf").agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("query_cells"))
    grid = F.broadcast(cells.join(blocks, "leaf"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    rows = index.join(grid, "leaf").select(
        "leaf", share("row_cells").alias("row_cell"), every("query_cells").alias("query_cell"), "vec_id", "vector"
    )
    wanted = asked.join(grid, "leaf").select(
        "leaf", every("row_cells").alias("row_cell"), share("query_cells").alias("query_cell"), "vec_id", "vector", "within"
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, points = _unpack(left)
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(ids):
            asked_ids, asked_points = _unpack(right)
            within = right.column("within").to_numpy()
            for lo in range(0, len(asked_ids), 64):
                block = _distances(asked_points[lo : lo + 64], points)
                for query_id, query, far, most in zip(asked_ids[lo : lo + 64], asked_points[lo : lo + 64], block, within[lo : lo + 64]):
                    out.append(_top(query_id, query, far, ids, points, k, most))
        query_id, vec_id, score = map(np.concatenate, zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    key = ["leaf", "row_cell", "query_cell"]
    return rows.groupBy(key).cogroup(wanted.groupBy(key)).applyInArrow(search, "query_id long, vec_id long, score double")


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    values = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64)
    return ids, values.reshape(len(ids), -1) if len(ids) else values.reshape(0, 1)


def _top(query_id, query, far, ids, points, k, within):
    """The ``k`` nearest rows of one cell that lie ``within`` a distance. Quick distances narrow
    the rows down, with room for their rounding; exact ones decide."""
    bound = within * within
    if len(ids) > k + 1:
        bound = min(bound, np.partition(far, k)[k])
    near = np.flatnonzero(far <= bound + 1e-9 * (query @ query + min(bound, far.max())))
    near = near[ids[near] != query_id]
    score = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
    first = np.lexsort((ids[near], score))[:k]
    first = first[score[first] <= within]
    return np.full(len(first), query_id), ids[near][first], score[first]
