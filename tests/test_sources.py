"""Reading extract files as numbered lines, rendering events, and the tuple-text sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from blotter.plans.job import run_extract_job, run_incident_job
from blotter.sources import sinks
from blotter.sources.events import render_event_lines
from blotter.sources.text_lines import read_lines

# File contents made up for the test: blank lines, a NUL byte, a carriage return,
# a tab and non-ASCII text must all survive byte for byte.
FILES = {
    "extract-a.csv": ["Date,Type,Place,Community", "", "01/01/2024 01:00:00 AM,THEFT,x,8", "a\x00b", "x\ry", "\tcafé 盗窃"],
    "extract-b.csv": [f"01/02/2024 0{i % 10}:00:00 PM,BATTERY,{'p' * (i * 37 % 400)},{i % 77 + 1}" for i in range(3000)],
}


def _write(folder):
    os.makedirs(folder)
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def test_read_lines_numbers_every_line(spark, scratch):
    folder = os.path.join(scratch, "files")
    _write(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 2
        got = sorted((r["source_file"], r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted((name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines))
    assert got == expected


def test_render_event_lines(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1, 0, 5, 9), 7, "view"),
        (50, dt.datetime(2024, 1, 1, 13, 0, 0), 80, "click"),
        (3, None, None, None),
    ]
    events = spark.createDataFrame(rows, "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING")
    got = {r["row_id"]: r["line"] for r in render_event_lines(events).collect()}
    assert got == {1: "01/01/2024 12:05:09 AM,view,x,8", 50: "01/01/2024 01:00:00 PM,click,x,", 3: ",,x,"}


def test_centroid_lines_layout(spark):
    df = spark.createDataFrame(
        [(4, 9.241528934242424e8, 710.8939393939394, 36.05555555555556), (2, -1.5e9, 379.0, 25.0)],
        "cluster_id INT, time_code DOUBLE, category_code DOUBLE, area_code DOUBLE",
    )
    got = sorted(r["line"] for r in sinks.centroid_lines(df).collect())
    assert got == ["((-1.5E9,379.0,25.0),2)", "((9.241528934242424E8,710.8939393939394,36.05555555555556),4)"]


def test_writers_refuse_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0)], "cluster_id INT, time_code DOUBLE, category_code DOUBLE, area_code DOUBLE")
    out = os.path.join(scratch, "clusters")
    sinks.write_centroids(df, out)
    with pytest.raises(Exception):
        sinks.write_centroids(df, out)
    assert [r["line"] for r in sinks.read_text_lines(spark, out).collect()] == ["((1.0,2.0,3.0),1)"]


def test_record_lines_keep_text_verbatim(spark, scratch):
    df = spark.createDataFrame([("13:05:09", " Theft\t盗窃", 43, 4)], "time_of_day STRING, category STRING, area INT, cluster_id INT")
    out = os.path.join(scratch, "records")
    sinks.write_records(df, out, by_cluster=True)
    assert os.path.isdir(os.path.join(out, "cluster_id=4"))
    assert [r["line"] for r in sinks.read_text_lines(spark, out).collect()] == ["((13:05:09, Theft\t盗窃,43),4)"]


def _job_lines(spark):
    # Made-up extract lines: 12 incidents, a header and an incomplete line.
    rows = [(0, "Date,Type,Place,Community"), (1, "01/01/2024 01:00:00 AM,THEFT,x,")]
    rows += [(i + 2, f"01/0{i % 9 + 1}/2024 {i % 12 + 1:02d}:0{i % 6}:00 {'AM' if i % 2 else 'PM'},{['THEFT', 'BATTERY', 'ASSAULT'][i % 3]},x,{i % 5 + 1}") for i in range(12)]
    return spark.createDataFrame(rows, "line_id BIGINT, line STRING")


def test_report_appends_and_keeps_earlier_runs(spark, scratch):
    lines = _job_lines(spark)
    report = os.path.join(scratch, "report")
    first = run_incident_job(lines, os.path.join(scratch, "out1"), report, k=3)
    second = run_incident_job(lines, os.path.join(scratch, "out2"), report, k=3, max_iter=20, rule="mode")
    one = [r["text"] for r in sinks.read_report(spark, report, first.run_id).collect()]
    assert one[:3] == ["Records Read: 14", "Records Filtered: 2", "Total Records for K-means: 12"]
    assert one[3] == "Printing results for cluster 1: "
    assert len(one) == 3 + 4 * 3
    assert len(sinks.read_report(spark, report, second.run_id).collect()) == 15
    assert spark.read.parquet(report).count() == 30


def test_job_fails_rather_than_overwrite(spark, scratch):
    lines = _job_lines(spark)
    out = os.path.join(scratch, "out")
    run_incident_job(lines, out, os.path.join(scratch, "r1"), k=3)
    with pytest.raises(Exception):
        run_incident_job(lines, out, os.path.join(scratch, "r2"), k=3)


def test_job_writes_nothing_if_one_folder_exists(spark, scratch):
    out = os.path.join(scratch, "out")
    os.makedirs(os.path.join(out, "records"))
    with pytest.raises(FileExistsError):
        run_incident_job(_job_lines(spark), out, os.path.join(scratch, "r"), k=3)
    assert os.listdir(out) == ["records"]


def test_job_over_text_files(spark, scratch):
    folder = os.path.join(scratch, "files")
    _write(folder)
    run = run_extract_job(spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "r"), k=3)
    # One incident is in the first file; every line of the second is one.
    assert (run.records_read, run.records_kept) == (3006, 3001)
    assert sum(r["n"] for r in run.summary.collect()) == 3001


def test_job_outputs_share_cluster_ids(spark, scratch):
    lines = _job_lines(spark)
    out = os.path.join(scratch, "out")
    run = run_incident_job(lines, out, os.path.join(scratch, "r"), k=3, by_cluster=True)
    sizes = {r["cluster_id"]: r["n"] for r in run.summary.collect()}
    saved = {}
    for cid in sizes:
        part = os.path.join(out, "records", f"cluster_id={cid}")
        saved[cid] = spark.read.text(part).count() if os.path.isdir(part) else 0
    assert saved == sizes
    assert sum(sizes.values()) == run.records_kept == 12


def test_shortest_double_text():
    from blotter.functions.text_format import shortest_text

    cases = [
        (9.241528934242424e8, "9.241528934242424E8"),
        (-1.5e9, "-1.5E9"),
        (379.0, "379.0"),
        (36.05555555555556, "36.05555555555556"),
        (2.0**-44, "5.684341886080802E-14"),
        (1e23, "1.0E23"),
        (1e7, "1.0E7"),
        (9999999.5, "9999999.5"),
        (0.001, "0.001"),
        (0.00099, "9.9E-4"),
        (0.0, "0.0"),
        (-0.0, "-0.0"),
    ]
    for v, text in cases:
        assert shortest_text(v) == text, v
        assert float(text) == v


def test_event_times_ignore_the_session_zone(spark):
    from blotter.sources.events import render_event_lines

    df = spark.sql("select 1L event_id, 'view' event_type, 5L user_id, timestamp_ntz'2024-03-10 02:30:00' ts")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert render_event_lines(df).first().line == "03/10/2024 02:30:00 AM,view,x,6"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
