"""Parsing of typed times, numbers and point-text lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trackjoin.functions.text import drop_final_cr, parse_decimal, parse_int_id, split_fields, strip_blanks
from trackjoin.functions.timeparse import parse_bound, parse_timestamp
from trackjoin.operators.temporal import during, typed_intervals
from trackjoin.sources.point_text import ingest_point_lines, join_point_pairs, points_xy

UTC = dt.timezone.utc


def test_parse_timestamp_layouts(spark):
    texts = [" 2024-03-01 00:00:00 ", "2024/03/01 00:00:00", "2024-02-30 00:00:00", "2024-3-01 00:00:00",
             "tomorrow", "", None, "2024-03-01 00:00:00.5", "2024-03/01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_timestamp("s"))).collect()]
    base = 1709251200000000
    assert got == [base, base, None, None, None, None, None, base + 500000, None]


def test_parse_bound_errors():
    assert parse_bound("2024/03/10 00:00:00") == dt.datetime(2024, 3, 10, tzinfo=UTC)
    for bad in ["tomorrow", "", "2024-02-30 00:00:00", None, "2024-03-10"]:
        with pytest.raises(ValueError):
            parse_bound(bad)


def test_during_bounds(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 10, 0, 0, 0, tzinfo=UTC)), (2, dt.datetime(2024, 3, 20, 0, 0, 0, 500000, tzinfo=UTC)),
         (3, dt.datetime(2024, 3, 20, tzinfo=UTC)), (4, None)], "id long, ts timestamp")
    ids = sorted(r[0] for r in during(df, "2024/03/10 00:00:00", "2024-03-20 00:00:00").select("id").collect())
    assert ids == [1, 3]
    assert during(df, "2024-03-20 00:00:00", "2024-03-10 00:00:00").count() == 0
    assert during(df, "2024-03-20 00:00:00", "2024-03-20 00:00:00").count() == 1
    with pytest.raises(ValueError):
        during(df, "not a time", "2024-03-20 00:00:00")


def test_typed_intervals(spark):
    rows = [(1, " 2024-03-01 00:00:00", "2024/03/02 00:00:00 "), (2, "2024-03-02 00:00:00", "2024-03-01 00:00:00"),
            (3, "2024-03-01 00:00:00", None), (4, "x", "2024-03-01 00:00:00"), (5, "2024-03-01 00:00:00", "2024-03-01 00:00:00")]
    df = spark.createDataFrame(rows, "interval_id long, time_start string, time_end string")
    got = {r["interval_id"]: r["usable"] for r in typed_intervals(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True}


def test_numbers(spark):
    texts = ["1.5", " -2 ", "1e3", ".5", "39,91", "N/A", "-", "nan", "inf", "1e999", "", None, "1_0"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [1.5, -2.0, 1000.0, 0.5, None, None, None, None, None, None, None, None, None]
    ids = [r[0] for r in df.select(parse_int_id(F.lit(" 5000000000 "))).limit(1).collect()]
    assert ids == [5000000000]


def lines(spark):
    # Made-up point-text lines covering the malformed kinds.
    rows = [
        ("lonlat/d/a.txt", 1, "ID;TIMESTAMP;LONG;LAT"),
        ("lonlat/d/a.txt", 2, " 7 ;2024-03-01 00:00:01;116.5;39.9\r"),
        ("lonlat/d/a.txt", 3, "7;2024/03/01 00:00:02;116.5;39.9;12.5"),
        ("lonlat/d/a.txt", 4, ""),
        ("lonlat/d/a.txt", 5, "7;2024-03-01 00:00:03;116.5"),
        ("lonlat/d/a.txt", 6, "7;2024-03-01 00:00:04;N/A;39.9"),
        ("lonlat/d/a.txt", 7, "x" * 3000 + "ü"),
        ("lonlat/d/a.txt", 8, "abc;2024-03-01 00:00:05;116.5;39.9"),
        ("latlon/d/b.txt", 1, "7,2024-03-01 00:00:01,39.9,116.5"),
        ("latlon/d/b.txt", 2, "7,2024-03-01 00:00:01.250,39.9,116.5"),
        ("latlon/d/b.txt", 3, "7,2024-03-01 00:00:02,39,91,116.5"),
        ("other/c.txt", 1, "7;2024-03-01 00:00:01;116.5;39.9"),
    ]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_ingest_splits_every_line(spark):
    good, bad = ingest_point_lines(lines(spark))
    g = {(r["path"], r["line_no"]): r for r in good.collect()}
    b = {(r["path"], r["line_no"]) for r in bad.collect()}
    assert set(g) == {("lonlat/d/a.txt", 2), ("lonlat/d/a.txt", 3), ("latlon/d/b.txt", 1),
                      ("latlon/d/b.txt", 2), ("latlon/d/b.txt", 3)}
    assert len(g) + len(b) == 12 and not (set(g) & b)
    assert (g[("latlon/d/b.txt", 1)]["lon"], g[("latlon/d/b.txt", 1)]["lat"]) == (116.5, 39.9)
    # Fields after the fourth are ignored: "39,91" keeps 39 as latitude, 91 is a fifth field.
    assert g[("latlon/d/b.txt", 3)]["lat"] == 39.0
    assert g[("lonlat/d/a.txt", 2)]["id"] == 7


def test_text_ids_and_pairs(spark):
    pts, rejects = points_xy(lines(spark), "lonlat", text_id=True)
    ids = sorted(r["id"] for r in pts.collect())
    assert ids == ["7", "7", "abc"]
    assert rejects.count() == 5
    pairs = join_point_pairs(lines(spark)).collect()
    # Only the exact time text "2024-03-01 00:00:01" appears on both sides.
    assert len(pairs) == 1 and pairs[0]["id"] == "7" and pairs[0]["right_point"]["x"] == 116.5


def test_fields_are_read_without_rewriting_text_by_patterns(spark):
    # Such steps, repeated for every field, took most of the time of reading a file.
    lines = spark.createDataFrame([("7 ; 2024/02/29 12:00:00.1234567 ; 1 ; 2\r",)], "line string")
    parts = split_fields(drop_final_cr("line"), ";")
    fields = lines.select(parts.alias("p")).select(
        strip_blanks(F.col("p")[0]).alias("id"), parse_timestamp(F.col("p")[1]).alias("ts"), parse_decimal(F.col("p")[3]).alias("y")
    )
    assert [(r["id"], r["us"], r["y"]) for r in fields.select("id", F.unix_micros("ts").alias("us"), "y").collect()] == [
        ("7", 1709208000123456, 2.0)
    ]
    slow = ("regexp_replace", "gettimestamp")
    plan = spark.range(1).select(strip_blanks(F.col("id").cast("string")), parse_timestamp(F.col("id").cast("string")))
    assert not any(name in plan._jdf.queryExecution().analyzed().toString().lower() for name in slow)
