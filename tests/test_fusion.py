"""Tracks of two sources made one, with clock errors removed."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.test_companions import SCHEMA, START
from trackjoin.operators.fusion import fused_tracks
from trackjoin.plans import batch
from trackjoin.plans import reference_sql as R


def test_equals_reference(spark, sf001):
    want = duck_rows(duck(sf001), R.FUSED_TRACKS)
    assert {r[4] for r in want} == {"a", "b", "both"}
    assert_same_rows(spark_rows(batch.fused_tracks(spark, sf001)), want)


def drive(id_, ahead=0.0, seconds=range(0, 60, 2), north=0.0):
    """A vehicle at some 10 m/s, seen by a clock that runs ``ahead``."""
    return [(id_, START + dt.timedelta(seconds=s + ahead), 20 + s * 1e-4, 10 + north) for s in seconds]


def test_offsets_of_each_clock(spark):
    a = [row for i in range(6) for row in drive(i)] + drive(8)
    b = drive(0, -4) + drive(1, 3) + drive(2, 2.5) + drive(3, 2, north=1.0) + drive(4, 9) + drive(5, 5) + drive(7) + drive(None)
    rows = fused_tracks(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)).collect()
    # 2 differs by part of a second and 3 was elsewhere; 4 fits best with the greatest offset.
    assert {r["id"]: r["offset_seconds"] for r in rows} == {0: -4, 1: 3, 2: 0, 3: 0, 4: 5, 5: 5, 7: 0, 8: None}
    kinds = {i: {r["source"] for r in rows if r["id"] == i} for i in range(9)}
    assert kinds[0] == kinds[1] == kinds[5] == {"both"} and kinds[7] == {"b"} and kinds[8] == {"a"}
    assert len({(r["id"], r["ts"]) for r in rows}) == len(rows)


@pytest.mark.parametrize("max_offset, offset", [(0, 0), (1, 0), (2, 2)])
def test_standing_still_and_narrow_limits(spark, max_offset, offset):
    still = [(1, START + dt.timedelta(seconds=s), 5.0, 5.0) for s in range(10, 14)]
    later = [(i, ts + dt.timedelta(seconds=2), x, y) for i, ts, x, y in still[:1]]
    got = fused_tracks(spark.createDataFrame(still[:1], SCHEMA), spark.createDataFrame(later, SCHEMA), max_offset).collect()
    assert {r["offset_seconds"] for r in got} == {offset}
    same = fused_tracks(spark.createDataFrame(still, SCHEMA), spark.createDataFrame(still, SCHEMA), max_offset).collect()
    assert {(r["source"], r["offset_seconds"]) for r in same} == {("both", 0)}
