"""Containment equals an exact even-odd count, and ignores ring direction."""

import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from trackjoin.operators.spatial import build_zone_index, join_within, locate, zone_ids
from trackjoin.plans import tables


def exact_inside(rings, px, py):
    """Even-odd rule with exact rational arithmetic; boundary points are outside."""
    crossings = 0
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            if (x1, y1) == (x2, y2):
                continue
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py):
                xi = x1 + Fraction(py - y1) * (x2 - x1) / (y2 - y1)
                if px < xi:
                    crossings += 1
    return crossings % 2 == 1


def random_rings(rnd):
    rings = []
    for _ in range(rnd.randint(1, 3)):
        cx, cy = rnd.randint(0, 20), rnd.randint(0, 20)
        ring = [(cx + rnd.randint(-6, 6), cy + rnd.randint(-6, 6)) for _ in range(rnd.randint(3, 7))]
        rings.append(ring + [ring[0]])
    return rings


def test_matches_exact_even_odd(spark):
    rnd = random.Random(11)
    zones = [(z, random_rings(rnd)) for z in range(40)]
    # One zone over everything and a tiny one, so that the grid has several levels.
    zones.append((40, [[(-90, -70), (80, -60), (70, 90), (-60, 80), (-90, -70)]]))
    zones.append((41, [[(5, 5), (5.03125, 5), (5.03125, 5.03125), (5, 5.03125), (5, 5)]]))
    points = []
    for z, rings in zones:
        verts = [p for r in rings for p in r]
        # Lattice points plus every vertex and every edge midpoint: many sit on boundaries.
        points += [(rnd.randint(-8, 28), rnd.randint(-8, 28)) for _ in range(15)]
        points += verts
        points += [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for r in rings for a, b in zip(r, r[1:])]
    points = sorted(set(points))
    zdf = spark.createDataFrame(
        [(z, [[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]) for z, rings in zones],
        "zone_id long, rings array<array<struct<x:double,y:double>>>",
    )
    pdf = spark.createDataFrame([(float(x), float(y)) for x, y in points], "lon double, lat double")
    want = {
        (float(x), float(y)): {
            z for z, rings in zones
            if exact_inside([[(Fraction(a), Fraction(b)) for a, b in r[:-1]] for r in rings], Fraction(x), Fraction(y))
        }
        for x, y in points
    }
    for options in ({}, {"broadcast_bytes": 0}):
        index = build_zone_index(zdf, cell_size=2.0, **options)
        assert len(index.levels) >= 3 and index.broadcast == (not options)
        rows = locate(pdf, index).select("lon", "lat", zone_ids().alias("ids")).collect()
        assert {(r["lon"], r["lat"]): set(r["ids"]) for r in rows} == want


def test_ring_direction_does_not_matter(spark, sf001):
    fixes = tables.fixes(spark, sf001)
    zones = tables.zones(spark, sf001)
    reversed_zones = zones.withColumn("rings", F.transform("rings", lambda r: F.reverse(r)))
    a = join_within(fixes, build_zone_index(zones)).select("id", "ts", "zone_id")
    b = join_within(fixes, build_zone_index(reversed_zones)).select("id", "ts", "zone_id")
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
