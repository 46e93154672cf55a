"""Last positions of another source and peaks of occupancy."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from trackjoin.operators.asof import position_as_of
from trackjoin.operators.occupancy import peak_occupancy
from trackjoin.plans import batch
from trackjoin.plans import reference_sql as R


@pytest.mark.parametrize(
    "job, sql", [(batch.position_as_of, R.LAST_SEEN_BY_B), (batch.zone_peak_occupancy, R.PEAK_OCCUPANCY)]
)
def test_matches_reference(spark, sf001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck(sf001), sql))


def at(seconds):
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_positions_are_carried_over_empty_buckets(spark):
    schema = "id long, ts timestamp, lon double, lat double"
    a = [(0, at(s), 1.0, 1.0) for s in (5, 5, 9, 1700, 90_000)] + [(None, at(5), 1.0, 1.0), (0, None, 1.0, 1.0), (7, at(5), 1.0, 1.0)]
    b = [(0, at(5), 2.0, 2.0), (0, at(8), 3.0, 3.0), (0, at(9), 4.0, 4.0), (0, at(9), 5.0, 4.0), (0, at(1701), 6.0, 6.0), (7, at(6), 9.0, 9.0)]
    found = position_as_of(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)).collect()
    assert sorted((r["id"], r["ts"].timestamp() - at(0).timestamp(), r["b_lon"]) for r in found if r["id"] is not None and r["ts"]) == [
        (0, 5, 2.0), (0, 5, 2.0), (0, 9, 3.0), (0, 1700, 3.0), (0, 90_000, 6.0), (7, 5, None)
    ]
    assert len(found) == len(a) and {r["b_ts"] for r in found if r["id"] is None or r["ts"] is None} == {None}


def test_one_busy_zone_over_many_time_ranges(spark):
    stays = [(i * 37 % 5000, i * 37 % 5000 + i % 900) for i in range(400)]
    rows = [(1, at(a), 1, 0) for a, _ in stays] + [(1, at(b), 0, 1) for _, b in stays]
    ends = spark.createDataFrame(rows, "zone_id long, ts timestamp, came long, left long")
    ends = ends.groupBy("zone_id", "ts").sum("came", "left").toDF("zone_id", "ts", "came", "left")
    counts = {s: sum(a <= s <= b for a, b in stays) for s in range(6000)}
    most = max(counts.values())
    first = min(s for s, n in counts.items() if n == most)
    for width in (60, 100_000):
        (row,) = peak_occupancy(ends, width).collect()
        assert row["vehicles"] == most and row["peak_ts"].timestamp() == at(first).timestamp()
