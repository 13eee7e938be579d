"""Near-duplicate documents with HyperMinHash.

For each of many hash functions, a document keeps a 16-bit register of its smallest shingle
hash: the leading-zero count and ten bits that follow. Documents that share all registers of
a band become candidates; the share of equal registers, corrected for chance collisions,
estimates their Jaccard similarity; what looks similar is confirmed on the full shingle sets.

Groups of copies can be huge, so pairs within a group are never listed. Documents with equal
sets are one class. In each bucket of a band the other classes are compared with one pivot,
which joins most of them. Classes of buckets that are left in several components are matched
by prefix: in any fixed order of all shingles, two similar sets share one of their first few.
With rare shingles first, and counting what can still follow, loose variants of one text meet
only where they could be similar enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.hashing import Hasher, mix, text_slices
from blotter.llm.tables import broadcast_if_small, stored

BANDS, BAND_REGISTERS = 24, 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
SLOT_BITS = 18
#: How far an estimate may fall short of the threshold before a pair is given up: five
#: standard deviations of the estimate, rounded up.
ESTIMATE_MARGIN = 0.22


class Shingler:
    """Distinct word shingles of texts, as sorted 64-bit hashes."""

    def __init__(self, words: int):
        self.hasher, self.words = Hasher(fold_case=True), words

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        starts, ends, bounds = self.hasher.words(data, offsets)
        hashes, own = self.hasher.windows(self.hasher.spans(data, starts, ends), bounds, self.words, True)
        return [np.unique(hashes[a:b]) for a, b in zip(own[:-1], own[1:])]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per non-empty set of hashes.

    A 64-bit float holds a number's magnitude and then its leading bits, so the smallest hash
    read as a float gives both parts of the register at once."""
    sizes = np.array([len(s) for s in sets])
    hashes, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    factors = np.random.default_rng(11).integers(1, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), REGISTERS), np.uint16)
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(hashes * factor, starts).astype(np.float64)
        out[:, i] = (least.view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)
    return out


def _set_id(hashes: np.ndarray) -> int | None:
    """A number for the whole set; none for an empty one."""
    if not len(hashes):
        return None
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes)))[0].view(np.int64))


def sketch(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, registers`` for every whole text. Equal sets have equal
    ``set_id``; a text without words has no set and no registers."""

    def run(batches):
        shingler = Shingler(words)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                sets = shingler(data, offsets)
                filled = [s for s in sets if len(s)]
                rows = iter(registers(filled)) if filled else iter(())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[lo:hi],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(_set_id, sets), pa.int64()),
                        pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "registers"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_id long, registers binary"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """``a, b, estimate`` for those of the pairs ``a, b`` whose registers agree well enough."""
    side = lambda name: classes.select(*(F.col(c).alias(f"{c}_{name}") for c in ("set_id", "n_shingles", "registers")))
    full = pairs.join(side("a"), F.col("a") == F.col("set_id_a")).join(side("b"), F.col("b") == F.col("set_id_b"))

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            read = lambda name: np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            equal = (read("registers_a") == read("registers_b")).mean(axis=1)
            m, n = (batch.column(c).to_numpy().astype(float) for c in ("n_shingles_a", "n_shingles_b"))
            chance = m * n / (m + n) ** 2 / 2**MANTISSA_BITS
            estimate = (equal - chance) / (1 - chance)
            kept = (estimate >= least - ESTIMATE_MARGIN) & (np.minimum(m, n) >= least * np.maximum(m, n))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(estimate)], ["a", "b", "estimate"]
            ).filter(pa.array(kept))

    return full.drop("set_id_a", "set_id_b").mapInArrow(run, "a long, b long, estimate double")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets reach the similarity."""
    left = sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("right"))
    full = left.join(broadcast_if_small(pairs.select("a", "b")), "a").join(right, "b")

    def run(batches):
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return full.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, set_id, size, place``: of each set the first shingles in a common order, as
    many as a set that is similar enough can't all lack.

    Shingles of rare slots come first. The slots are a histogram of fixed size, whatever the
    input; how well it tells rare from frequent affects only the number of matches."""

    def count(batches):
        slots = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for packed in batch.column("hashes"):
                hashes = np.frombuffer(packed.as_py(), np.uint64)
                slots += np.bincount((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(slots))
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], ["slot", "n"])

    counted = sets.select("hashes").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    slots = np.zeros(1 << SLOT_BITS, np.int64)
    slots[counted["slot"]] = counted["n"]
    shared = sets.sparkSession.sparkContext.broadcast(slots)

    def run(batches):
        frequency = shared.value
        for batch in batches:
            parts = [(np.empty(0, np.int64),) * 4]
            for set_id, packed in zip(batch.column("set_id").to_pylist(), batch.column("hashes")):
                hashes = np.frombuffer(packed.as_py(), np.uint64)
                n = len(hashes)
                order = np.lexsort((hashes, frequency[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]))
                first = hashes[order[: n + 1 - (n * percent + 99) // 100]].view(np.int64)
                parts.append((first, np.full(len(first), set_id), np.full(len(first), n), np.arange(len(first))))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p)) for p in zip(*parts)], ["shingle", "set_id", "size", "place"])

    return sets.select("set_id", "hashes").mapInArrow(run, "shingle long, set_id long, size long, place long")


def _full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_id, hashes`` of the wanted classes, from one document of each."""

    def run(batches):
        shingler = Shingler(words)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                sets = shingler(data, offsets)
                columns = [batch.column("set_id")[lo:hi], pa.array(map(_set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "own_id", "hashes"])

    texts = documents.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
    sets = texts.select("set_id", "text").mapInArrow(run, "set_id long, own_id long, hashes binary")
    # Rows that share an id can have another text.
    return sets.where("set_id = own_id").drop("own_id")


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: one row per row of ``documents``.

    Two documents are linked if ``percent`` of their united shingles (runs of ``words`` words,
    A-Z lower-cased) are common to both; a shorter text is one shingle, a text without words is
    linked with nothing. ``component_id`` is the smallest ``doc_id`` that links lead to and
    ``kept`` marks the documents that have it. A row with a null id is linked with nothing: its
    component is null and it is kept."""
    rows = stored(sketch(documents, words), "near-duplicate-sketches")
    known = rows.where("set_id is not null and doc_id is not null")
    classes = known.groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    classes = stored(classes, "near-duplicate-classes")
    components = _class_components(documents, classes, words, percent)
    node = F.coalesce("component", "set_id").alias("component")
    placed = classes.join(components, F.col("set_id") == F.col("node"), "left").select("set_id", "first", node)
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(smallest, "component").select("set_id", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        rows.join(placed, "set_id", "left")
        .withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near duplicates; see
    ``group_near_duplicates``. Of rows that repeat both id and text, one stays."""
    gone = group_near_duplicates(documents, words, percent).where("not kept").select("doc_id").distinct()
    left = documents.join(broadcast_if_small(stored(gone, "near-duplicates")), "doc_id", "left_anti")
    again = documents.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = stored(again, "repeated-ids")
    if again.isEmpty():
        return left
    again = broadcast_if_small(again)
    repeated = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(again, "doc_id", "left_anti").unionByName(repeated)


def _class_components(documents: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component`` for every class that a confirmed link connects with another."""
    band, width = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))), 2 * BAND_REGISTERS
    part = F.substring("registers", F.col("band") * width + 1, F.lit(width))
    buckets = classes.select("set_id", "first", "registers", band.alias("band"))
    buckets = buckets.select(F.xxhash64("band", part).alias("bucket"), "set_id", "first")
    pivots = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("set_id", F.struct("first", "set_id")).alias("pivot"))
    open_members = stored(buckets.join(pivots.where("n > 1"), "bucket").select("bucket", "set_id", "pivot"), "near-duplicate-buckets")

    wanted = open_members.select("set_id").distinct().join(classes, "set_id").select("set_id", F.col("first").alias("doc_id"))
    sets = stored(_full_sets(documents, stored(wanted, "near-duplicate-wanted"), words), "near-duplicate-sets")

    def compare(pairs: DataFrame) -> DataFrame:
        return stored(_likely(pairs, classes, percent / 100), "near-duplicate-pairs")

    def confirm(pairs: DataFrame) -> DataFrame:
        return stored(_confirmed(stored(pairs, "near-duplicate-pairs"), sets, percent), "near-duplicate-links")

    def apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
        """The pairs whose sides are in different components."""
        for side in ("a", "b"):
            own = components.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
            pairs = pairs.join(own, side, "left")
        return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")

    def joined(components: DataFrame, links: DataFrame) -> DataFrame:
        """The components once ``links`` connect them too."""
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return stored(connected_components(known.unionAll(links)), "near-duplicate-components")

    # Most classes join a component through the pivot they resemble most.
    likely = compare(open_members.where("set_id != pivot").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct())
    components = connected_components(confirm(likely.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))))
    components = joined(components, confirm(apart(likely, components)))

    # A pivot has met its whole bucket and leaves it.
    loose = _mixed(open_members.where("set_id != pivot"), components).select("set_id", "component").distinct()
    loose = broadcast_if_small(stored(loose, "near-duplicate-loose"))
    prefixes = stored(_prefixes(sets.join(loose, "set_id", "left_semi"), percent).join(loose, "set_id"), "near-duplicate-prefixes")
    mixed = prefixes.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    prefixes = prefixes.join(mixed.select("shingle"), "shingle")
    one, other = prefixes.alias("a"), prefixes.alias("b")
    # What can be common to both sets, given how far into each this shingle is.
    both = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    similar = 100 * both >= percent * (F.col("a.size") + F.col("b.size") - both)
    met = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set_id") < F.col("b.set_id"))
    pairs = one.join(other, met & (F.col("a.component") != F.col("b.component")) & similar)
    pairs = pairs.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    return joined(components, confirm(compare(pairs).select("a", "b")))


def _mixed(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` of the buckets that hold several components, with their ``component``."""
    placed = members.join(components, F.col("set_id") == F.col("node"), "left")
    placed = placed.select("bucket", "set_id", F.coalesce("component", "set_id").alias("component"))
    parts = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(parts.where("low != high").select("bucket"), "bucket")
