"""Journeys along the same route, against every pair of journeys."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import duck
from tests.test_companions import SCHEMA, START, metres
from trackjoin.operators.similarity import route_distance, similar_tracks
from trackjoin.plans import batch


def direct(a, b):
    """The distance from its definition, over all pairs of positions."""
    row = []
    for i, p in enumerate(a):
        new = []
        for j, q in enumerate(b):
            came = [v for v in (row[j] if i else None, row[j - 1] if i and j else None, new[-1] if j else None) if v is not None]
            new.append(max(metres(p, q), min(came)) if came else metres(p, q))
        row = new
    return row[-1]


def test_distance_of_random_paths():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([(rng.uniform(0, 0.01), rng.uniform(0, 0.003)) for _ in range(rng.randint(1, 9))] for _ in range(2))
        want = direct(a, b)
        assert route_distance(np.array(a), np.array(b), want + 1e-6) == pytest.approx(want)
        assert route_distance(np.array(a), np.array(b), want - 1e-6) is None


def journeys(rows, max_gap=300, least=10):
    places = defaultdict(set)
    for id_, ts, lon, lat in rows:
        good = id_ and ts and lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90 and (lon, lat) != (0, 0)
        if good:
            places[id_, ts].add((lon, lat))
    runs, before = {}, None
    for (id_, ts), found in sorted(places.items()):
        if len(found) == 1:
            if not before or before[0] != id_ or (ts - before[1]).total_seconds() > max_gap:
                path = runs[id_, ts.timestamp()] = []
            path.extend(found)
            before = id_, ts
    return {key: path for key, path in runs.items() if len(path) >= least}


def test_finds_every_pair_in_the_tables(spark, sf001):
    a, b = (journeys(duck(sf001).execute(f"SELECT id, ts, lon, lat FROM {t}").fetchall()) for t in ("fixes", "fixes_b"))
    want = {}
    for key, path in a.items():
        for other, its in b.items():
            if metres(path[0], its[0]) <= 200 and metres(path[-1], its[-1]) <= 200:
                away = direct(path, its)
                if away <= 200:
                    want[key + other] = away
    got = {(r[0], r[1].timestamp(), r[2], r[3].timestamp()): r[4] for r in batch.similar_tracks(spark, sf001).collect()}
    assert len(want) > 10 and got == pytest.approx(want)


def test_other_ids_times_and_rhythms(spark):
    def drive(id_, start, every, turn=0.0):
        return [
            (id_, START + dt.timedelta(seconds=start + s), (359.995 + s * 1e-4) % 360 - 180, 20 + turn * s * (120 - s) * 1e-6)
            for s in range(0, 121, every)
        ]

    a = spark.createDataFrame(drive(1, 0, 5) + drive(0, 0, 5) + drive(2, 0, 60), SCHEMA)
    b = drive(7, 5000, 4) + drive(8, 0, 5, turn=1.0) + drive(8, 9000, 8) + drive(9, 0, 5)[::-1]
    b += [(10, START + dt.timedelta(seconds=i), r[2], r[3]) for i, r in enumerate(reversed(drive(1, 0, 5)))]
    got = {(r["a_id"], r["b_id"], (r["b_start"] - START.replace(tzinfo=None)).total_seconds()) for r in similar_tracks(a, spark.createDataFrame(b, SCHEMA), max_metres=60.0).collect()}
    assert got == {(1, 7, 5000.0), (1, 8, 9000.0), (1, 9, 0.0)}
    assert similar_tracks(a, a.limit(0)).count() == 0
