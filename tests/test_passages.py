"""Zones crossed between fixes, against exact arithmetic over every zone."""

import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from trackjoin.operators.passages import _met_zones, passed_zones
from trackjoin.operators.spatial import build_zone_index

ZONES = "zone_id long, rings array<array<struct<x: double, y: double>>>"
FIXES = "id long, ts timestamp, lon double, lat double"


def inside(rings, x, y):
    odd = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return False
            if (y1 > y) != (y2 > y):
                odd ^= (cross > 0) == (y2 > y1)
    return odd


def crossed(rings, a, b):
    if inside(rings, *a) or inside(rings, *b):
        return False
    dx, dy = b[0] - a[0], b[1] - a[1]
    cuts = {Fraction(0), Fraction(1)}
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            across = dx * (y2 - y1) - dy * (x2 - x1)
            if across:
                cuts.add(((x1 - a[0]) * (y2 - y1) - (y1 - a[1]) * (x2 - x1)) / across)
    cuts = sorted(t for t in cuts if 0 <= t <= 1)
    return any(inside(rings, a[0] + (s + t) / 2 * dx, a[1] + (s + t) / 2 * dy) for s, t in zip(cuts, cuts[1:]))


def test_crossed_zones_match_exact_arithmetic(spark):
    draw = random.Random(7)
    # Made-up zones on a coarse lattice, so lines often touch corners and follow edges.
    zones = {}
    for z in range(60):
        x, y, w, h = draw.randint(1, 40), draw.randint(1, 40), draw.randint(1, 9), draw.randint(1, 9)
        corners = [(x, y), (x + w, y), (x + w, y + h), (x, y + h)]
        if z % 3 == 0:
            corners = [(x + draw.randint(0, 9), y + draw.randint(0, 9)) for _ in range(5)]
        zones[z] = [[*corners, corners[0]]]
    zones[60] = [[(5, 5), (45, 5), (45, 45), (5, 45), (5, 5)], [(10, 10), (40, 10), (40, 40), (10, 40), (10, 10)]]
    path = [(draw.randint(1, 50), draw.randint(1, 50)) for _ in range(300)]
    want = {
        (t, z)
        for t, (a, b) in enumerate(zip(path, path[1:]))
        for z, rings in zones.items()
        if t % 50 != 49 and crossed([[tuple(map(Fraction, p)) for p in r] for r in rings], tuple(map(Fraction, a)), tuple(map(Fraction, b)))
    }
    layer = spark.createDataFrame([(z, [[(float(x), float(y)) for x, y in r] for r in rings]) for z, rings in zones.items()], ZONES)
    # Every 50th step takes longer than the longest gap.
    rows = spark.createDataFrame([(t, float(x), float(y)) for t, (x, y) in enumerate(path)], "t long, lon double, lat double")
    fixes = rows.select(F.lit(1).cast("long").alias("id"), F.timestamp_seconds(F.col("t") * 60 + F.floor(F.col("t") / 50) * 900).alias("ts"), "lon", "lat")
    fixes = fixes.union(spark.createDataFrame([(None, None, 1.0, 1.0), (2, None, None, 1.0)], FIXES))
    for broadcast_bytes in (1 << 28, 0):
        found = passed_zones(fixes, build_zone_index(layer, broadcast_bytes=broadcast_bytes))
        seconds = F.unix_seconds("from_ts")
        got = [(int(r[0]), r[1]) for r in found.select(F.floor((seconds - F.floor(seconds / 3900) * 900) / 60), "zone_id").collect()]
        assert len(want) > 500 and len(got) == len(set(got)) and set(got) == want


def test_no_zones(spark):
    fixes = spark.createDataFrame([(1, None, 1.0, 1.0)], FIXES)
    assert passed_zones(fixes, build_zone_index(spark.createDataFrame([], ZONES))).collect() == []


def test_only_unclear_crossings_need_the_exact_test(spark):
    square = [(2.2, 2.2), (4.3, 2.2), (4.3, 4.3), (2.2, 4.3), (2.2, 2.2)]
    index = build_zone_index(spark.createDataFrame([(7, [square])], ZONES))
    # Straight through, along an edge, across two corners, and past the zone.
    rows = [(1, 1.0, 2.8, 4.0, 0.7), (2, 1.0, 2.2, 4.0, 0.0), (3, 1.0, 1.0, 4.0, 4.0), (4, 1.0, 5.0, 4.0, 0.0)]
    lines = spark.createDataFrame(rows, "id long, x double, y double, dx double, dy double").select(
        "*", F.lit(0).alias("from_ts"), F.lit(1).alias("to_ts"), F.array().cast("array<bigint>").alias("ends")
    )
    bounds = {level: {"left": 0, "right": 9, "bottom": 0, "top": 9} for level, _ in index.levels}
    met = {r["id"]: r["plain"] for r in _met_zones(lines, index, bounds).collect()}
    assert met == {1: True, 2: False, 3: False}


def test_met_edges_stay_with_their_line(spark):
    square = [(2.2, 2.2), (4.3, 2.2), (4.3, 4.3), (2.2, 4.3), (2.2, 2.2)]
    index = build_zone_index(spark.createDataFrame([(7, [square])], ZONES))
    fields = "id long, __b long, from_ts long, to_ts long, x double, y double, dx double, dy double, ends array<long>"
    lines = spark.createDataFrame([(1, 0, 3, 4, 1.0, 2.8, 4.0, 0.7, [])], fields)
    bounds = {level: {"left": 0, "right": 9, "bottom": 0, "top": 9} for level, _ in index.levels}
    met = _met_zones(lines.repartition("id", "__b"), index, bounds)
    assert [(r["id"], r["zone_id"], r["plain"]) for r in met.collect()] == [(1, 7, True)]
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert index.broadcast and not re.search(r"Exchange hashpartitioning\([^\n]*from_ts", plan)
