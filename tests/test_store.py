"""Table writers: reruns replace partitions, merges are idempotent."""

import datetime as dt

from trackjoin.operators.store import (
    create_store,
    merge_into_store,
    read_changes,
    read_store,
    rows_per_day,
    upsert,
    write_by_day,
    write_changes,
)

UTC = dt.timezone.utc
SCHEMA = "id long, ts timestamp, lon double, lat double"


def fixes(spark):
    # Made-up fixes over two days plus a row without a time.
    t = dt.datetime(2024, 3, 1, 23, 59, 59, tzinfo=UTC)
    return spark.createDataFrame(
        [(1, t, 1.0, 1.0), (1, t, 1.0, 1.0), (2, t + dt.timedelta(seconds=2), 2.0, 2.0), (3, None, 3.0, 3.0)], SCHEMA
    )


def test_rerun_replaces_days(spark, tmp_path):
    path = str(tmp_path / "by_day")
    write_by_day(fixes(spark), path)
    write_by_day(fixes(spark), path)
    got = {r["day"]: r["rows"] for r in rows_per_day(spark, path).collect()}
    assert got == {dt.date(2024, 3, 1): 2, dt.date(2024, 3, 2): 1, None: 1}
    assert spark.read.parquet(path).count() == 4


def test_merge_is_idempotent_and_updates_win(spark, tmp_path):
    store = str(tmp_path / "store")
    create_store(fixes(spark), store, "a")
    t = dt.datetime(2024, 3, 1, 23, 59, 59, tzinfo=UTC)
    updates = spark.createDataFrame([(1, t, 9.0, 9.0), (4, t, 4.0, 4.0), (None, t, 0.0, 0.0)], SCHEMA)
    merge_into_store(spark, updates, store, "b")
    first = sorted(map(tuple, read_store(spark, store).collect()))
    merge_into_store(spark, updates, store, "b")
    second = sorted(map(tuple, read_store(spark, store).collect()))
    assert first == second
    assert [(r[0], r[2], r[4]) for r in first] == [(1, 9.0, "b"), (2, 2.0, "a"), (4, 4.0, "b")]


def test_update_that_stops_half_way_is_not_read(spark, tmp_path):
    store = tmp_path / "store"
    create_store(fixes(spark), str(store), "a")
    before = sorted(map(tuple, read_store(spark, str(store)).collect()))
    t = dt.datetime(2024, 3, 1, 23, 59, 59, tzinfo=UTC)
    merge_into_store(spark, spark.createDataFrame([(1, t, 9.0, 9.0)], SCHEMA), str(store))
    after = sorted(map(tuple, read_store(spark, str(store)).collect()))
    # As after a stop: files are there, but the version is not marked as finished.
    (store / "version=1" / "_SUCCESS").unlink()
    assert sorted(map(tuple, read_store(spark, str(store)).collect())) == before != after
    rows = spark.createDataFrame([(1, t, 9.0, 9.0, "b", t.date())], SCHEMA + ", source string, day date")
    upsert(spark, rows, str(store), ["id", "ts"], "day", 1)
    assert sorted(map(tuple, read_store(spark, str(store)).collect())) == after


def test_latest_row_of_each_key_across_snapshots(spark, tmp_path):
    path, schema = str(tmp_path / "latest"), "id long, at long"
    want = {}
    for version in range(7):
        rows = [(k, version) for k in range(version % 4 + 1)] if version != 3 else []
        want |= dict(rows)
        for _ in range(2):  # the second is a replay
            write_changes(spark.createDataFrame(rows, schema), path, ["id"], version, snapshot_every=2)
        if version == 6:
            (tmp_path / "latest" / "whole" / "version=5" / "_SUCCESS").unlink()
        got = read_changes(spark, path, ["id"], spark.createDataFrame([], schema).schema)
        assert sorted(map(tuple, got.collect())) == sorted(want.items())


def test_no_changes_yet(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, at long").schema
    assert read_changes(spark, str(tmp_path / "none"), ["id"], schema).collect() == []


def test_validation_split_keeps_every_row(spark, tmp_path):
    from trackjoin.operators.quality import validate
    from trackjoin.operators.store import write_split

    # Made-up fixes, one per rule plus a valid one and a repeat.
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(1, t, 116.4, 39.9), (1, t, 116.4, 39.9), (None, t, 1.0, 1.0), (2, t, float("nan"), 1.0),
            (3, t, 200.0, 1.0), (4, t, 0.0, 0.0)]
    tagged = validate(spark.createDataFrame(rows, SCHEMA))
    write_split(tagged, "reason", str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    bad = sorted(r["reason"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert clean.count() == 2
    assert bad == ["missing", "no_fix", "not_finite", "out_of_range"]
