"""Tables that outlive a run: labels in buckets, versions, the register and added files."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from blotter.operators.register import merge_messages, read_register, start_register
from blotter.plans import new_files
from blotter.sources.buckets import open_bucketed, save_bucketed, with_stored_labels
from blotter.sources.text_lines import read_lines
from blotter.sources.versions import current_version, publish, read_version

CENTERS = [(1, (0.0, 300.0, 5.0)), (2, (0.0, 300.0, 60.0)), (3, (9e18, 0.0, 0.0))]


def test_stored_labels_join_without_a_shuffle(spark, scratch):
    run = uuid.uuid4().hex
    incidents = spark.range(100).selectExpr("id * 3 AS line_id", "'x' AS category")
    labels = spark.range(60).selectExpr("id * 3 AS line_id", "CAST(id % 4 AS INT) AS cluster_id")
    stored = save_bucketed(labels, f"l{run}", f"{scratch}/labels", "line_id", 4)
    joined = with_stored_labels(save_bucketed(incidents, f"i{run}", f"{scratch}/incidents", "line_id", 4), stored)
    got = {r.line_id: r.cluster_id for r in joined.collect()}
    assert got == {i * 3: i % 4 if i < 60 else None for i in range(100)}
    assert "Exchange" not in joined._jdf.queryExecution().toString()
    again = open_bucketed(spark, f"o{run}", f"{scratch}/labels", "line_id BIGINT, cluster_id INT", "line_id", 4)
    assert "Exchange" not in with_stored_labels(spark.table(f"i{run}"), again)._jdf.queryExecution().toString()
    assert again.exceptAll(stored).count() == 0 == stored.exceptAll(again).count()


def test_readers_find_complete_versions_only(spark, scratch):
    assert current_version(spark, scratch) is None
    with pytest.raises(LookupError):
        read_version(spark, scratch, "a")
    one, two = spark.range(1), spark.range(2)
    assert publish(spark, scratch, {"a": one, "b": one}) == 1
    reader = read_version(spark, scratch, "a")
    broken = two.select(F.raise_error(F.lit("lost")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        publish(spark, scratch, {"a": two, "b": broken})
    assert current_version(spark, scratch) == 1
    assert publish(spark, scratch, {"a": two, "b": two}) == 2
    assert [read_version(spark, scratch, t, v).count() for v in (None, 1) for t in "ab"] == [2, 2, 1, 1]
    assert reader.count() == 1


def test_register_counts_a_message_once(spark, scratch):
    line = lambda area: f"01/02/2024 01:00:00 PM,THEFT,x,{area}"
    lines = spark.createDataFrame([(1, line(1)), (2, line(1) + ",,"), (3, line(2)), (4, "junk")], "line_id LONG, line STRING")
    at = lambda hour: dt.datetime(2024, 1, 3, hour)
    first = [(7, at(5), line(1)), (7, at(5), line(1)), (8, at(4), line(3)), (9, at(1), "junk")]
    more = [(8, at(4), line(3)), (10, at(2), line(1) + ",")]
    start_register(lines, scratch)
    for messages in (first, first, more, first):
        merge_messages(spark.createDataFrame(messages, "feed_offset LONG, arrived_at TIMESTAMP_NTZ, line STRING"), scratch)
    got = {r.area: tuple(r)[1:] for r in read_register(spark, scratch).collect()}
    assert got == {
        1: ("THEFT", "13:00:00", 1, 2, 2, at(2)),
        2: ("THEFT", "13:00:00", 2, 1, 0, None),
        3: ("THEFT", "13:00:00", 3, 0, 1, at(4)),
    }


def add_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.writelines(line + "\n" for line in lines)


def test_added_files_are_read_once(spark, scratch, monkeypatch):
    files, state = f"{scratch}/files", f"{scratch}/state"
    theft = lambda hour, area, kind="THEFT": f"01/02/2024 {hour:02}:00:00 AM,{kind},x,{area}"
    add_file(files, "b.csv", ["header", theft(1, 2), theft(2, 4)])
    add_file(files, "c.csv", [theft(3, 58), "", theft(2, 4, "HTEFT")])
    run = lambda: {r.cluster_id: tuple(r)[1:] for r in new_files.run_new_files(spark, files, state, CENTERS).collect()}
    record, fails = new_files._record, iter([True, False])

    def failing(lines, centers):
        if next(fails, False):
            raise RuntimeError("executor lost")
        return record(lines, centers)

    monkeypatch.setattr(new_files, "_record", failing)
    with pytest.raises(Exception, match="executor lost"):
        run()
    first = run()
    # Two files, six lines, four incidents; equal codes go to the first file and line.
    assert first[1][:3] == (2, 3, 3) and first[1][5] == pytest.approx(10 / 3) and first[1][6] == "THEFT" and first[1][8:] == (2, 6, 2, 4)
    assert first[2][:3] == (2, 1, 1) and first[3] == (2, 0, 0, *CENTERS[2][1], None, None, None, 6, 2, 4)
    # A batch that was recorded before its run failed is recorded again.
    records = spark.read.parquet(f"{state}/records")
    spark.createDataFrame(records.collect(), records.schema).write.mode("append").parquet(f"{state}/records")
    assert run() == {c: (0, 0, *r[2:]) for c, r in first.items()}
    add_file(files, "a.csv", [theft(2, 4, "EHTFT"), theft(5, 59)])
    second = run()
    assert second[1][:3] == (1, 1, 4) and second[1][6] == "EHTFT" and second[2][:3] == (1, 1, 2)
    assert {r[-3:] for r in second.values()} == {(8, 2, 6)}


def test_many_splits_are_joined_without_a_broadcast(spark, scratch, monkeypatch):
    from blotter.plans import workspace

    for i in range(4):
        add_file(f"{scratch}/files", f"{i}.txt", [f"{i}-{n}" for n in range(1, 30)])
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 3)
    got = {(r.source_file, r.line_no, r.line) for r in read_lines(spark, f"{scratch}/files").collect()}
    assert got == {(f"{i}.txt", n, f"{i}-{n}") for i in range(4) for n in range(1, 30)}
