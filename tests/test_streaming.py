"""Feed streams: once per offset, no drops for late stamps, restarts resume exactly."""

from __future__ import annotations

import datetime as dt
import os

from blotter.streaming import feed as stream

CENTERS = [(1, (0.0, 500.0, 10.0)), (2, (1.0e9, 500.0, 50.0))]


def _messages(start, count, late_every=0):
    # Feed messages made up for the test; every seventh is delivered twice.
    out = []
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    for i in range(start, start + count):
        stamp = base + dt.timedelta(minutes=i)
        if late_every and i % late_every == 0:
            stamp -= dt.timedelta(days=3)
        line = f"03/01/2024 0{i % 9 + 1}:15:00 PM,THEFT,x,{i % 77 + 1}" if i % 10 else "garbage line"
        out.append((5_000_000_000 + i, stamp, line))
        if i % 7 == 0:
            out.append((5_000_000_000 + i, stamp, line))
    return out


def _land(spark, folder, name, rows):
    df = spark.createDataFrame(rows, stream.FEED_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_once_per_offset_across_restarts(spark, scratch):
    land, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(land)
    _land(spark, land, "part1", _messages(0, 40, late_every=9))
    qs = stream.start_ingest(stream.read_feed(spark, land + "/*"), f"{out}/inc", f"{out}/bad", f"{out}/ck")
    stream.await_all(qs)
    _land(spark, land, "part2", _messages(40, 30) + _messages(35, 3))
    qs = stream.start_ingest(stream.read_feed(spark, land + "/*"), f"{out}/inc", f"{out}/bad", f"{out}/ck")
    stream.await_all(qs)
    inc = spark.read.parquet(f"{out}/inc").collect()
    bad = spark.read.parquet(f"{out}/bad").collect()
    offsets = [r["feed_offset"] - 5_000_000_000 for r in inc]
    assert sorted(offsets) == [i for i in range(70) if i % 10]
    assert sorted(r["feed_offset"] - 5_000_000_000 for r in bad) == [i for i in range(70) if i % 10 == 0]
    assert {r["reason"] for r in bad} == {"incomplete"}


def test_running_counts_and_daily_clusters(spark, scratch):
    land, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(land)
    _land(spark, land, "part1", _messages(0, 50, late_every=11))
    q = stream.start_ingest_counts(stream.read_feed(spark, land + "/*"), f"{out}/counts", f"{out}/ck1")
    stream.await_all([q])
    r = spark.read.parquet(f"{out}/counts").first()
    assert (r["records_read"], r["records_dropped"], r["records_kept"]) == (50, 5, 45)
    q = stream.start_daily_cluster_counts(stream.read_feed(spark, land + "/*"), CENTERS, f"{out}/daily", f"{out}/ck2")
    stream.await_all([q])
    days = spark.read.parquet(f"{out}/daily").collect()
    assert sum(r["n"] for r in days) == 45
    late = {(dt.datetime(2024, 3, 1, 8) + dt.timedelta(minutes=i) - dt.timedelta(days=3)).date() for i in range(0, 50, 11) if i % 10}
    assert late <= {r["day"] for r in days}


def test_files_that_land_late_lose_nothing(spark, scratch):
    """A table that is a folder of files, one of them far behind the newest offsets."""
    land, out = os.path.join(scratch, "feed.parquet"), os.path.join(scratch, "out")
    os.makedirs(land)
    for name, start in (("a", 0), ("b", 9_000_000), ("c", 18_000_000), ("d", 100)):
        _land(spark, land, name, _messages(start, 60))
        feed = stream.read_feed(spark, f"{land}*/*")
        stream.await_all([stream.start_ingest_counts(feed, f"{out}/counts", f"{out}/ck1")])
        stream.await_all(stream.start_ingest(feed, f"{out}/inc", f"{out}/bad", f"{out}/ck2"))
    assert spark.read.parquet(f"{out}/counts").first()["records_read"] == 240
    assert spark.read.parquet(f"{out}/inc").count() + spark.read.parquet(f"{out}/bad").count() == 240
