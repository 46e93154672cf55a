"""The closest other objects at each instant, against every pair of objects."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import duck
from trackjoin.operators.companions import find_closest, nearest_objects
from trackjoin.plans import batch
from trackjoin.plans import reference_sql as R

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id long, ts timestamp, lon double, lat double"


def metres(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    s = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(s)))


def found(df):
    rows = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        rows[r["id"], r["ts"].timestamp()].append((r["rank"], r["other_id"], r["metres"]))
    return rows


def assert_nearest(got, want):
    assert got.keys() == want.keys()
    for key, rows in want.items():
        assert [r[:2] for r in got[key]] == [r[:2] for r in rows], key
        assert [r[2] for r in got[key]] == pytest.approx([r[2] for r in rows], rel=1e-6, abs=1e-3)


def test_equals_reference(spark, sf001):
    want = defaultdict(list)
    for id_, ts, rank, other, away in sorted(duck(sf001).execute(R.CLOSEST_OBJECTS).fetchall(), key=lambda r: r[2]):
        want[id_, ts.timestamp()].append((rank, other, away))
    assert len(want) > 1000
    assert_nearest(found(batch.nearest_objects(spark, sf001)), want)


@pytest.mark.parametrize("k, slot_seconds", [(1, 10), (4, 3), (4, 100)])
def test_crowds_loners_poles_and_the_antimeridian(spark, k, slot_seconds):
    rng = random.Random(k + slot_seconds)
    homes = [(116.3, 39.9, 0.001)] * 25 + [(179.9999, 10.0, 0.001)] * 6 + [(0.0, 89.99, 60.0)] * 5 + [(-60.0, -40.0, 5.0)] * 2
    rows = []
    for i, (lon, lat, spread) in enumerate(homes, 1):
        for second in rng.sample(range(90), 12):
            x = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
            rows.append((i, START + dt.timedelta(seconds=second), x, lat + rng.uniform(-0.001, 0.001)))
    want, by_id = {}, defaultdict(list)
    for row in rows:
        by_id[row[0]].append(row)
    for i, ts, lon, lat in rows:
        others = []
        for j, track in by_id.items():
            past = [r for r in track if r[1] <= ts <= r[1] + dt.timedelta(seconds=20)]
            if j != i and past:
                others.append((metres((lon, lat), max(past, key=lambda r: r[1])[2:]), j))
        if others:
            want[i, ts.timestamp()] = [(n, j, m) for n, (m, j) in enumerate(sorted(others)[:k], 1)]
    assert_nearest(found(nearest_objects(spark.createDataFrame(rows, SCHEMA), k, 20.0, slot_seconds)), want)


def test_rows_that_tell_no_position(spark):
    rows = [
        (1, START, 10.0, 10.0), (1, START, 10.0, 10.0), (2, START, 10.0, 10.0), (3, START, 10.0, 10.0),
        (0, START, 10.0, 10.0), (None, START, 10.0, 10.0), (4, None, 10.0, 10.0), (5, START, 0.0, 0.0),
        (6, START, 10.0, float("nan")), (7, START, 10.0, 10.0), (7, START, 11.0, 10.0),
    ]
    got = found(nearest_objects(spark.createDataFrame(rows, SCHEMA), k=5))
    at = START.timestamp()
    assert got == {(1, at): [(1, 2, 0.0), (2, 3, 0.0)], (2, at): [(1, 1, 0.0), (2, 3, 0.0)], (3, at): [(1, 1, 0.0), (2, 2, 0.0)]}
    assert nearest_objects(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_busy_moment_is_searched_by_place():
    """A crowd, a wide region, both poles and the antimeridian, with many equal positions."""
    rng = np.random.default_rng(3)
    n, k = 900, 3
    lon = np.concatenate([rng.normal(116.3, 0.002, 400), rng.uniform(100, 130, 300), rng.choice([-179.9999, 179.9999], 200)])
    lat = np.concatenate([rng.normal(39.9, 0.002, 400), rng.uniform(20, 50, 300), rng.choice([-89.999, 0.0, 89.999], 200)])
    ids, since = rng.permutation(n) // 2, rng.integers(0, 100, n)
    until, asking = since + 50, np.flatnonzero(since >= 20)
    got = {(own, rank): (ids[other], m) for part in find_closest(ids, since, until, lon, lat, asking, k) for own, rank, other, m in zip(*part)}
    x, y = np.radians(lon), np.radians(lat)
    for own in asking:
        known = np.flatnonzero((ids != ids[own]) & (since <= since[own]) & (since[own] < until))
        s = np.sin((y[known] - y[own]) / 2) ** 2 + np.cos(y[own]) * np.cos(y[known]) * np.sin((x[known] - x[own]) / 2) ** 2
        away = 2 * 6371008.8 * np.arcsin(np.sqrt(np.clip(s, 0, 1)))
        for rank, at in enumerate(np.lexsort((ids[known], away))[:k], 1):
            assert got.pop((own, rank)) == (ids[known[at]], pytest.approx(away[at], abs=1e-6))
    assert not got
