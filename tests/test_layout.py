"""Fixes stored by place and time."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from trackjoin.operators import layout
from trackjoin.plans import batch, tables
from trackjoin.plans import reference_sql as R

CITY = (116.3, 39.85, 116.4, 39.95)


def test_window_matches_reference(spark, sf001):
    assert_same_rows(spark_rows(batch.fixes_in_box(spark, sf001)), duck_rows(duck(sf001), R.FIXES_IN_DEFAULT_BOX))


def test_one_store_serves_all_windows_from_few_files(spark, sf001, tmp_path):
    fixes, path = tables.fixes(spark, sf001), str(tmp_path / "store")
    layout.write_by_place(fixes, path)
    rows = spark.read.parquet(f"{path}/fixes").select(*fixes.columns)
    assert_same_rows(spark_rows(rows), spark_rows(fixes))
    small = (116.38, 39.9, 116.4, 39.92, "2024-03-10 00:00:00", "2024-03-10 12:00:00")
    files = spark.read.parquet(f"{path}/files").count()
    assert files > 50 and len(layout.files_in_box(spark, path, *small)) < files / 4
    for box in (small, (-180.0, -90.0, 180.0, 90.0, "1900-01-01 00:00:00", "2100/01/01 00:00:00")):
        west, south, east, north, start, end = box
        inside = fixes.where(
            f"lon between {west} and {east} and lat between {south} and {north}"
            f" and ts between timestamp '{start}' and timestamp '{end.replace('/', '-')}'"
        )
        assert_same_rows(spark_rows(layout.read_box(spark, path, *box)), spark_rows(inside))
    assert layout.read_box(spark, path, *CITY, "2024-03-12 00:00:00", "2024-03-10 00:00:00").count() == 0
    with pytest.raises(ValueError):
        layout.read_box(spark, path, *CITY, "tomorrow", "2024-03-10 00:00:00")


def test_curve_takes_bits_in_turn(spark):
    places = [(x * 360 / 2**20 - 180, y * 360 / 2**20 - 180, h) for x, y, h in ((0, 0, 0), (5, 0, 0), (0, 3, 0), (2**20 - 1, 2**19 + 7, 9))]
    origin = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(x + 1e-7, y + 1e-7, origin + dt.timedelta(hours=h)) for x, y, h in places]
    df = spark.createDataFrame(rows, "lon double, lat double, ts timestamp").coalesce(1)
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(layout.curve_key(F.col("lon"), F.col("lat"), F.col("ts"))).collect()]

    def woven(x, y, h):
        return sum((n >> bit & 1) << 3 * bit + at for at, n in enumerate((x, y, h)) for bit in range(20))

    assert got == [woven(*v) for v in ((0, 0, 2**19), (5, 0, 2**19), (0, 3, 2**19), (2**20 - 1, 2**19 + 7, 2**19 + 9))]
