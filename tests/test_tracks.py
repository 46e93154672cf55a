"""Trajectory pairing rules, ordering and partition controls."""

import datetime as dt
from collections import Counter

import pytest

from trackjoin.operators.tracks import (
    join_fixes,
    join_fixes_checked,
    match_within_tolerance,
    order,
    partition_count,
    repartition,
    unmatched,
)

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
SCHEMA = "id long, ts timestamp, lon double, lat double"


def sides(spark):
    # Made-up fixes: repeated keys, null keys, and B times off by 1 s and 400 ms.
    a = spark.createDataFrame(
        [(1, T0, 1.0, 1.0), (1, T0, 1.0, 1.0), (None, T0, 0.0, 0.0), (2, None, 0.0, 0.0), (3, T0, 5.0, 5.0)], SCHEMA)
    b = spark.createDataFrame(
        [(1, T0, 2.0, 2.0), (1, T0, 3.0, 3.0), (1, T0, None, 4.0), (None, T0, 0.0, 0.0),
         (3, T0 + dt.timedelta(seconds=1), 6.0, 6.0), (3, T0 + dt.timedelta(milliseconds=400), 7.0, 7.0)], SCHEMA)
    return a, b


def test_pairs_multiply_and_skip_null_keys(spark):
    a, b = sides(spark)
    out = join_fixes(a, b).collect()
    assert len(out) == 6
    assert {(r["lon"], r["lat"]) for r in out} == {(2.0, 2.0), (3.0, 3.0), (None, 4.0)}
    assert all(r["id"] == r["right_id"] == 1 for r in out)
    want = Counter(map(tuple, out))
    assert Counter(map(tuple, join_fixes_checked(a, b, 0).collect())) == want
    assert Counter(map(tuple, join_fixes(a, b, broadcast=True).collect())) == want


def test_unmatched_keep_null_keys(spark):
    a, b = sides(spark)
    assert unmatched(a, b).count() == 3
    assert unmatched(b, a).count() == 3


def test_tolerance_contains_exact_pairs(spark):
    a, b = sides(spark)
    out = match_within_tolerance(a, b, 1.0).collect()
    assert len(out) == 6 + 2
    assert match_within_tolerance(a, b, 0.5).count() == 6 + 1


def test_order_nulls_first_and_numeric(spark):
    df = spark.createDataFrame([(10,), (2,), (None,), (1,)], "id long")
    assert [r[0] for r in order(df, "id").collect()] == [None, 1, 2, 10]
    text = spark.createDataFrame([("10",), ("2",), ("1",)], "id string")
    assert [r[0] for r in order(text, "id").collect()] == ["1", "10", "2"]
    assert [r[0] for r in order(df, "id", limit=2).collect()] == [None, 1]


def test_repartition_rules(spark):
    a, _ = sides(spark)
    assert repartition(a, None) is a
    assert partition_count(repartition(a, 1)) == 1
    assert partition_count(repartition(a, 17)) == 17
    assert repartition(a, 17).count() == 5
    for bad in (0, -1, 2.5):
        with pytest.raises(ValueError):
            repartition(a, bad)


def test_pairs_columns_distinct(spark, tmp_path):
    a, b = sides(spark)
    out = join_fixes(a, b)
    assert out.columns == ["id", "ts", "right_id", "lon", "lat"]
    out.write.parquet(str(tmp_path / "pairs"))
    assert spark.read.parquet(str(tmp_path / "pairs")).count() == 6
