"""Line cleaning: field counting, malformed lines, clock text and the ingest counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import ingest
from blotter.sources.sinks import write_incidents

# Lines made up for the test: one per rule of the extract layout.
CASES = [
    (1, "01/01/2017 12:05:09 AM,THEFT,x,8", ("0:05:09", "THEFT", 8)),
    (2, "01/01/2017 01:02:03 AM,BATTERY,x,25", ("01:02:03", "BATTERY", 25)),
    (3, "01/01/2017 12:00:00 PM,NARCOTICS,,17", ("12:00:00", "NARCOTICS", 17)),
    (4, "01/01/2017 01:05:09 PM,BURGLARY,x,43", ("13:05:09", "BURGLARY", 43)),
    (5, "01/01/2017 11:59:59 PM,OTHER OFFENSE,x,63,,", ("23:59:59", "OTHER OFFENSE", 63)),
    (6, "01/01/2017 07:30:00 pm,THEFT,x,30", ("07:30:00", "THEFT", 30)),
    (7, "01/01/2017 08:00:00 AM,THEFT,x,", "incomplete"),
    (8, '01/01/2017 08:00:00 AM,THEFT,"a,b",8', "incomplete"),
    (9, "", "incomplete"),
    (10, "Date,Type,Place,Community", "malformed"),
    (11, "01/01/2017 08:00:00 AM,THEFT,x,8.0", "malformed"),
    (12, "01/01/2017 08:00:00 AM,,x,8", "malformed"),
    (13, "01/01/2017 20:00:00,THEFT,x,8", "malformed"),
    (14, "01/01/2017 08:00:00 AM,THEFT,x, 8", "malformed"),
    (15, "01/01/2017 13:05:00 PM,THEFT,x,+8", ("25:05:00", "THEFT", 8)),
    (16, "01/01/2017 12:00:00 am,THEFT,x,-3", ("0:00:00", "THEFT", -3)),
    (17, "01/01/2017 8:05:00 AM  ,THEFT\t,x,8", ("8:05:00", "THEFT\t", 8)),
    (18, "01/01/2017 08:00: AM,THEFT,x,8", "malformed"),
    (19, "01/01/2017 08:00:00:99 PM,THEFT,x,8", ("20:00:00", "THEFT", 8)),
    (20, "01/01/2017 08:00:00 AM,THEFT,x,2147483648", "malformed"),
    (21, "a,b,c,d,e", "incomplete"),
    (22, ",,,,", "incomplete"),
    (23, "01/01/2017 10:00:00 PM,THEFT,x,8,\r", "incomplete"),
    (24, "01/01/2017 10:00:00 PM,THEFT,x,8\r", "malformed"),
    (25, "01/01/2017 10:00:00 PM,THEFT,x,8\n", "malformed"),
    (26, "01/01/2017 10\r:00:00 PM,THEFT,x,8", "malformed"),
    (27, "01/01/2017 2147483636:05:09 PM,THEFT,x,8", ("-2147483648:05:09", "THEFT", 8)),
    (28, "01/01/2017 2147483635:05:09 PM,THEFT,x,8", ("2147483647:05:09", "THEFT", 8)),
    (29, "01/01/2017 -2147483648:05:09 PM,THEFT,x,8", ("-2147483636:05:09", "THEFT", 8)),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, line) for i, line, _ in CASES], "line_id BIGINT, line STRING")


def test_parse_rules(lines):
    got = {r["line_id"]: r for r in ingest.with_parse(lines).collect()}
    for i, _, expected in CASES:
        row = got[i]
        if isinstance(expected, str):
            assert row["status"] == expected, i
            assert row["time_of_day"] is None and row["category"] is None and row["area"] is None
        else:
            assert row["status"] == "ok", i
            assert (row["time_of_day"], row["category"], row["area"]) == expected, i


def test_parse_incidents_keeps_only_good_lines(lines):
    kept = {r["line_id"] for r in ingest.parse_incidents(lines).collect()}
    assert kept == {i for i, _, e in CASES if not isinstance(e, str)}


def test_malformed_and_kept_partition_the_lines(lines):
    bad = ingest.malformed_lines(lines, keep=()).collect()
    kept = ingest.parse_incidents(lines).collect()
    ids = sorted([r["line_id"] for r in bad] + [r["line_id"] for r in kept])
    assert ids == sorted(i for i, _, _ in CASES)
    reasons = {r["line_id"]: r["reason"] for r in bad}
    assert reasons == {i: e for i, _, e in CASES if isinstance(e, str)}


def test_strict_mode_names_a_malformed_line(lines):
    with pytest.raises(Exception, match="malformed incident line, line_id="):
        ingest.parse_incidents(lines, on_malformed="error").collect()


def test_strict_mode_without_malformed_lines_equals_drop_mode(lines):
    malformed = [i for i, _, e in CASES if e == "malformed"]
    clean = lines.where(~lines["line_id"].isin(malformed))
    assert sorted(ingest.parse_incidents(clean, on_malformed="error").collect()) == sorted(
        ingest.parse_incidents(clean).collect()
    )


def test_strict_mode_writes_nothing(spark, lines, scratch):
    out = f"{scratch}/strict"
    with pytest.raises(Exception):
        ingest.parse_incidents(lines, on_malformed="error").write.parquet(out)
    import os

    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
    if os.path.exists(out):
        assert not [f for f in os.listdir(out) if f.endswith(".parquet")]


def test_counts(lines):
    r = ingest.ingest_counts(ingest.with_parse(lines)).first()
    n_bad = sum(isinstance(e, str) for _, _, e in CASES)
    assert (r["records_read"], r["records_dropped"], r["records_kept"]) == (len(CASES), n_bad, len(CASES) - n_bad)


def test_drop_incomplete_keeps_fields_verbatim(lines):
    rows = {r["line_id"]: r for r in ingest.drop_incomplete(lines).collect()}
    assert 7 not in rows and 9 not in rows and 21 not in rows
    assert (rows[3]["f0"], rows[3]["f1"], rows[3]["f2"], rows[3]["f3"]) == ("01/01/2017 12:00:00 PM", "NARCOTICS", "", "17")
    assert rows[17]["f1"] == "THEFT\t"


def test_clock_12_text(lines):
    r = lines.where("line_id = 1").select(ingest.clock_12_text(lines["line"]).alias("c")).first()
    assert r["c"] == "12:05:09 AM"


def test_parse_plan_has_no_python_and_no_shuffle(lines):
    plan = ingest.parse_incidents(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_many_inner_delimiters_parse_quickly(spark):
    import time

    from blotter.functions.fields import split_trimmed

    df = spark.createDataFrame([("a" + "," * 100_000 + "b,",)], "line string")
    began = time.perf_counter()
    assert df.select(F.size(split_trimmed(F.col("line"), ","))).first()[0] == 100_001
    assert time.perf_counter() - began < 10


def test_late_arrivals_by_calendar_day(spark):
    # Feed messages made up for the test.
    rows = [
        (1, "2024-03-03 00:01:00", "03/01/2024 11:59:00 PM,A,x,1"),
        (1, "2024-03-03 00:01:00", "03/01/2024 11:59:00 PM,A,x,1"),
        (2, "2024-03-03 23:00:00", "03/02/2024,only a date"),
        (3, "2024-03-03 23:00:00", "02/30/2024 1:00:00 AM,A,x,1"),
        (4, "2024-03-03 23:00:00", "03/09/2024"),
        (5, "2024-03-04 23:00:00", "3/1/2024 x"),
    ]
    df = spark.createDataFrame(rows, "feed_offset long, at string, line string")
    df = df.select("feed_offset", F.col("at").cast("timestamp_ntz").alias("arrived_at"), "line")
    assert [(str(r.day), r.n, r.n_late) for r in ingest.late_arrivals(df).collect()] == [("2024-03-03", 3, 1)]


def test_counts_are_taken_while_writing(spark, scratch):
    lines = spark.createDataFrame([(i, line) for i, line, _ in CASES], "line_id BIGINT, line STRING")
    want = [(i, *incident) for i, _, incident in CASES if isinstance(incident, tuple)]
    states = [incident for *_, incident in CASES]
    counts = write_incidents(lines, f"{scratch}/incidents")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/incidents").collect())) == want
    assert counts == {
        "records_read": len(CASES),
        "records_incomplete": states.count("incomplete"),
        "records_malformed": states.count("malformed"),
        "records_kept": len(want),
    }
    assert set(write_incidents(lines.limit(0), f"{scratch}/none").values()) == {0}
    with pytest.raises(Exception, match="already exists"):
        write_incidents(lines, f"{scratch}/incidents")
