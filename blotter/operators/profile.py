"""Describing clusters: member selection, profiles, mixes and tightness.

Every profile is a grouped aggregate with bounded buffers, so a cluster holding a
third of all rows is combined map-side before the shuffle and never gathered into one
task:

* ``min_code`` and ``nearest`` use ``min_by`` with a struct key (one value per group).
* ``mode`` counts ``(cluster, attribute, value)`` first, which spreads a hot cluster's
  values over many reducers, then picks the winner with ``min_by`` per
  ``(cluster, attribute)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_RULES = ("min_code", "nearest", "mode")


def select_cluster(labelled: DataFrame, cluster_id: int, label: str = "cluster_id") -> DataFrame:
    """Member rows of one cluster. They come out of a generator: a filter would be pushed below
    the labels and repeat all that leads to them."""
    member = F.explode(F.when(F.col(label) == int(cluster_id), F.array(F.lit(True))))
    return labelled.select("*", member.alias("_member")).drop("_member")


def profile_min_code(labelled: DataFrame, id_col: str = "line_id", label: str = "cluster_id", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Per cluster, the category and clock text with the smallest code and the smallest
    area; ties go to the smallest ``tiebreak`` columns, then the smallest id, and each pick is
    made on its own."""
    return labelled.groupBy(F.col(label).alias("cluster_id")).agg(
        F.min_by("category", F.struct("category_code", *tiebreak, id_col)).alias("category"),
        F.min_by("time_of_day", F.struct("time_code", *tiebreak, id_col)).alias("time_of_day"),
        F.min("area").alias("area"),
    )


def profile_nearest(
    labelled: DataFrame,
    centroids: DataFrame,
    id_col: str = "line_id",
    label: str = "cluster_id",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Per cluster, the category, clock text and area whose codes lie closest to the
    cluster's centroid; ties as in ``profile_min_code``. ``centroids`` holds the one row of
    every label (k rows); they become part of the expressions, so there is no join."""
    codes = ("category_code", "time_code", "area_code")
    own = F.create_map(
        *(v for r in centroids.collect() for v in (F.lit(r["cluster_id"]), F.array(*(F.lit(r[c]) for c in codes))))
    )
    away = [F.abs(F.col(c) - own[F.col(label)][i]) for i, c in enumerate(codes)]
    return labelled.groupBy(F.col(label).alias("cluster_id")).agg(
        *(F.min_by(c, F.struct(d, *tiebreak, id_col)).alias(c) for c, d in zip(("category", "time_of_day", "area"), away))
    )


def profile_mode(labelled: DataFrame, label: str = "cluster_id") -> DataFrame:
    """Per cluster, the most frequent category, clock text and area. Texts compare
    exactly; ties go to the smallest value (code-point order for texts, numeric for area)."""
    long = labelled.select(
        F.col(label).alias("cluster_id"),
        F.inline(
            F.array(
                F.named_struct(F.lit("attr"), F.lit(0), F.lit("txt"), F.col("category"), F.lit("num"), F.lit(None).cast("int")),
                F.named_struct(F.lit("attr"), F.lit(1), F.lit("txt"), F.col("time_of_day"), F.lit("num"), F.lit(None).cast("int")),
                F.named_struct(F.lit("attr"), F.lit(2), F.lit("txt"), F.lit(None).cast("string"), F.lit("num"), F.col("area")),
            )
        ),
    )
    counts = long.groupBy("cluster_id", "attr", "txt", "num").agg(F.count(F.lit(1)).alias("n"))
    winners = counts.groupBy("cluster_id", "attr").agg(
        F.min_by(F.struct("txt", "num"), F.struct(-F.col("n"), F.col("num"), F.col("txt"))).alias("w")
    )
    return winners.groupBy("cluster_id").agg(
        F.max(F.when(F.col("attr") == 0, F.col("w.txt"))).alias("category"),
        F.max(F.when(F.col("attr") == 1, F.col("w.txt"))).alias("time_of_day"),
        F.max(F.when(F.col("attr") == 2, F.col("w.num"))).alias("area"),
    )


def profile_clusters(
    labelled: DataFrame,
    rule: str = "mode",
    centroids: DataFrame | None = None,
    id_col: str = "line_id",
    label: str = "cluster_id",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """``cluster_id, category, time_of_day, area`` by ``rule``: ``'min_code'`` (smallest
    codes), ``'nearest'`` (codes closest to the centroid) or ``'mode'`` (most frequent)."""
    if rule == "min_code":
        return profile_min_code(labelled, id_col, label, tiebreak)
    if rule == "nearest":
        if centroids is None:
            raise ValueError("rule 'nearest' needs the centroids")
        return profile_nearest(labelled, centroids, id_col, label, tiebreak)
    if rule == "mode":
        return profile_mode(labelled, label)
    raise ValueError(f"rule must be one of {PROFILE_RULES}, not {rule!r}")


def _with_share(counts: DataFrame) -> DataFrame:
    size = F.sum("n").over(Window.partitionBy("cluster_id"))
    return counts.withColumn("share", F.col("n") / size)


def category_mix(labelled: DataFrame, label: str = "cluster_id") -> DataFrame:
    """``cluster_id, category, n, share`` of each cluster's members per exact category."""
    counts = labelled.groupBy(F.col(label).alias("cluster_id"), "category").agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts)


def area_mix(labelled: DataFrame, label: str = "cluster_id") -> DataFrame:
    """``cluster_id, area, n, share`` of each cluster's members per area."""
    counts = labelled.groupBy(F.col(label).alias("cluster_id"), "area").agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts)


def hour_mix(labelled: DataFrame, label: str = "cluster_id") -> DataFrame:
    """``cluster_id, hour, n``: hour is the integer before the first ``':'`` of the
    clock text, so PM hours above 12 show up as 25-35."""
    hour = F.substring_index("time_of_day", ":", 1).try_cast("int")
    return labelled.groupBy(F.col(label).alias("cluster_id"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def time_bands(labelled: DataFrame, cluster_ids: list[int], label: str = "cluster_id") -> DataFrame:
    """``cluster_id, n, n_times, first_time, last_time, hours`` for every id: how many members
    have a clock time between 0:00 and 23:59, how many distinct ones, the range they span and
    the hours they fall in. Seconds are ignored."""
    hour = F.substring_index("time_of_day", ":", 1).try_cast("int")
    minute = F.get(F.split("time_of_day", ":"), 1)
    minute = F.when(minute.rlike(r"^[0-9]+\z"), minute.try_cast("int"))
    times = labelled.select(F.col(label).alias("cluster_id"), F.when(hour.between(0, 23) & minute.between(0, 59), hour * 60 + minute).alias("at"))
    # At most 1,440 rows a cluster are left for the second aggregate.
    counted = times.groupBy("cluster_id", "at").agg(F.count("*").alias("n")).where(F.col("at").isNotNull())
    bands = counted.groupBy("cluster_id").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_times"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.sort_array(F.collect_set(F.floor(F.col("at") / 60).cast("int"))).alias("hours"),
    )
    ids = labelled.sparkSession.createDataFrame([(int(c),) for c in cluster_ids], "cluster_id INT")
    text = lambda at: F.when(F.col(at).isNotNull(), F.format_string("%02d:%02d", F.floor(F.col(at) / 60), F.col(at) % 60))
    return F.broadcast(ids).join(bands, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_times", F.lit(0)).cast("bigint").alias("n_times"),
        text("first").alias("first_time"),
        text("last").alias("last_time"),
        F.coalesce("hours", F.array().cast("array<int>")).alias("hours"),
    )


def cluster_sizes(labelled: DataFrame, cluster_ids: list[int], label: str = "cluster_id") -> DataFrame:
    """``cluster_id, n, share`` for every id in ``cluster_ids``, empty clusters included."""
    spark = labelled.sparkSession
    ids = spark.createDataFrame([(int(c),) for c in cluster_ids], "cluster_id INT")
    counts = labelled.groupBy(F.col(label).alias("cluster_id")).agg(F.count(F.lit(1)).alias("n"))
    sized = F.broadcast(ids).join(counts, "cluster_id", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy())
    return sized.withColumn("share", F.col("n") / total).select("cluster_id", "n", "share")


def within_cluster_cost(with_dist: DataFrame, cluster_ids: list[int], label: str = "cluster_id", dist: str = "dist") -> DataFrame:
    """``cluster_id, n, cost, mean_cost`` for every id; mean is null for an empty cluster."""
    spark = with_dist.sparkSession
    ids = spark.createDataFrame([(int(c),) for c in cluster_ids], "cluster_id INT")
    agg = with_dist.groupBy(F.col(label).alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(dist).alias("cost")
    )
    out = F.broadcast(ids).join(agg, "cluster_id", "left")
    return out.select(
        "cluster_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (F.col("cost") / F.col("n")).alias("mean_cost"),
    )


def distance_quantiles(with_dist: DataFrame, label: str = "cluster_id", dist: str = "dist", accuracy: int = 10000) -> DataFrame:
    """``cluster_id, n, p50, p90`` of the members' distance to their centre. The
    quantiles come from a mergeable sketch whose rank error is at most n/accuracy,
    so a hot cluster is summarised map-side."""
    q = F.percentile_approx(dist, [0.5, 0.9], accuracy)
    return with_dist.groupBy(F.col(label).alias("cluster_id")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "cluster_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def label_crosstab(labelled: DataFrame, left: str, right: str) -> DataFrame:
    """``left, right, n`` for every pair of labels held by at least one row."""
    return labelled.groupBy(left, right).agg(F.count(F.lit(1)).alias("n"))
