"""Intervals far longer than the data, and counts equal to the plain range join."""

from pyspark.sql import functions as F

from trackjoin.operators.temporal import _spans, count_in_intervals, join_time_range


def test_centuries_and_edges(spark):
    fixes = spark.sql(
        "select id % 5 as id, timestamp_micros(1709251200000000 + id * 97300001) as ts from range(500)"
        " union all select 9, timestamp '1980-01-06 00:00:00' union all select null, timestamp '2024-03-01 05:00:00'"
        " union all select 1, null"
    )
    intervals = spark.sql(
        "select * from values (1, timestamp '1700-01-01', timestamp '2300-01-01'),"
        " (2, timestamp '2024-03-01 01:30:00', timestamp '2024-03-01 05:00:00'),"
        " (3, timestamp '2024-03-01 02:00:00', timestamp '2024-03-01 02:00:00'),"
        " (4, timestamp '2024-03-02', timestamp '2024-03-01') as t(interval_id, time_start, time_end)"
    )
    for limit in (2_000_000, 0):
        pairs = join_time_range(fixes, intervals, broadcast_rows=limit)
        want = {tuple(r) for r in pairs.groupBy("interval_id", "id").agg(F.count("*")).collect()}
        got = {tuple(r) for r in count_in_intervals(fixes, intervals, "id", broadcast_rows=limit).collect()}
        assert got == want
        assert pairs.where("interval_id = 1").count() == 502


def test_short_intervals_list_only_their_own_hours(spark):
    """Years of hourly fixes and many short intervals."""
    times = spark.sql("select timestamp_micros(id * 3600000000) as ts from range(20000)")
    intervals = spark.sql(
        "select id, timestamp_micros(id * 7200000000 + 1) as a, timestamp_micros(id * 7200000000 + 3600000000) as b from range(3000)"
    )
    assert _spans(times, intervals, "ts", "a", "b", 3_600_000_000).count() == 6000
