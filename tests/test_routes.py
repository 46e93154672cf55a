"""Frequent routes against a walk over every track."""

from collections import defaultdict

from tests.compare import duck
from trackjoin.operators.routes import frequent_routes
from trackjoin.plans import batch
from trackjoin.plans.reference_sql import _FIX_POSITIONS, _ZONE_SETS, _with_containment

SETS = _with_containment(_FIX_POSITIONS, _ZONE_SETS) + "SELECT id, epoch_us(ts), zset FROM seq WHERE id <> 0 ORDER BY id, ts"


def walk(trips):
    """All routes of (id, [entered zones of each step]) with the objects that follow them."""
    found = defaultdict(set)
    for id_, steps in trips:
        held = []
        for entered in steps:
            held = [route + (z,) for route in held for z in entered if z not in route]
            for route in held:
                found[route].add(id_)
            held += [(z,) for z in entered]
    return {route: len(ids) for route, ids in found.items() if len(ids) > 1}


def test_equals_a_walk_over_all_tracks(spark, sf001):
    trips, last = [], (None, 0, [])
    for id_, at, zones in duck(sf001).execute(SETS).fetchall():
        goes_on = id_ == last[0] and at - last[1] <= 300e6
        if not goes_on:
            trips.append((id_, []))
        entered = [z for z in zones if not goes_on or z not in last[2]]
        if entered:
            trips[-1][1].append(entered)
        last = id_, at, zones
    want = walk(trips)
    got = {tuple(r["route"]): r["vehicles"] for r in batch.frequent_zone_routes(spark, sf001).collect()}
    assert got == want and want


def test_loops_and_short_tracks(spark):
    tracks = {1: "abcab", 2: "bcab", 3: "abc", 4: "a", 5: "cc"}
    rows = [(i, n, ord(z), n > 0) for i, track in tracks.items() for n, z in enumerate(track)]
    steps = spark.createDataFrame(rows, "id long, step long, zone_id long, follows boolean")
    got = {"".join(map(chr, r["route"])): r["vehicles"] for r in frequent_routes(steps).collect()}
    assert got == {"ab": 3, "bc": 3, "ca": 2, "abc": 2, "bca": 2, "cab": 2}
    assert frequent_routes(steps.limit(0)).collect() == []
