"""Shared areas of zones, against exact fractions."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from trackjoin.operators.overlaps import overlapping_zones
from trackjoin.plans import batch


def exactly(*shapes):
    """Common area of shapes (lists of rings) by exact arithmetic."""
    edges = [
        [(*map(Fraction, a), *map(Fraction, b)) for ring in rings for a, b in zip(ring, ring[1:] + ring[:1]) if a[1] != b[1]]
        for rings in shapes
    ]
    flat = [e for shape in edges for e in shape]
    heights = {y for e in flat for y in (e[1], e[3])}
    for (x1, y1, x2, y2), (x3, y3, x4, y4) in combinations(flat, 2):
        cross = (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3)
        if cross:
            heights.add(y1 + ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / cross * (y2 - y1))
    heights = sorted(heights)
    total = Fraction(0)
    for low, high in zip(heights, heights[1:]):
        y = (low + high) / 2
        cuts = [sorted(a + (y - b) * (c - a) / (d - b) for a, b, c, d in shape if min(b, d) < y < max(b, d)) for shape in edges]
        marks = sorted({x for cut in cuts for x in cut})
        for left, right in zip(marks, marks[1:]):
            if all(sum(x <= left for x in cut) % 2 for cut in cuts):
                total += (right - left) * (high - low)
    return float(total)


def box(x, y, w, h):
    x, y, w, h = map(float, (x, y, w, h))
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def test_holes_islands_and_touching_zones(spark):
    rng = np.random.default_rng(3)
    shapes = {
        1: [box(0, 0, 4, 4), box(1, 1, 2, 2)],
        2: [box(1.5, 1.5, 1, 1)],
        3: [box(0.5, 0.5, 2, 2)[::-1]],
        4: [box(4, 0, 2, 4)],
        5: [box(0, 0, 1, 1), box(5, 3, 3, 3)],
        6: [[(0.0, 0.0), (3.0, 3.0), (3.0, 0.0), (0.0, 3.0), (0.0, 3.0), (0.0, 0.0)]],
        7: [box(-500, -500, 1000, 1000)],
        8: [box(100, 100, 1e-3, 1e-3)],
        9: [box(2, 2, 0, 1)],
        10: [box(0, 0, 4, 4), box(1, 1, 2, 2)],
        **{20 + i: [[tuple(p) for p in rng.uniform(0, 5, (7, 2)).round(2).tolist()]] for i in range(4)},
    }
    zones = spark.createDataFrame(list(shapes.items()), "zone_id long, rings array<array<struct<x: double, y: double>>>")
    got = {(r["zone_a"], r["zone_b"]): r for r in overlapping_zones(zones).collect()}
    for a, b in combinations(sorted(shapes), 2):
        area = exactly(shapes[a], shapes[b])
        assert ((a, b) in got) == (area > 1e-9), (a, b, area)
        if area > 1e-9:
            assert got[a, b]["area"] == pytest.approx(area, rel=1e-9)
            assert got[a, b]["share_a"] == pytest.approx(area / exactly(shapes[a]), rel=1e-9)
            assert got[a, b]["share_b"] == pytest.approx(area / exactly(shapes[b]), rel=1e-9)
    assert got[1, 10]["share_a"] == pytest.approx(1) and (1, 2) not in got and (1, 4) not in got


def test_zone_layer(spark, sf0001):
    rings = {
        r["zone_id"]: [[(p["x"], p["y"]) for p in ring] for ring in r["rings"]]
        for r in spark.read.parquet(f"{sf0001}/zones.parquet").collect()
    }
    got = {(r["zone_a"], r["zone_b"]): r["area"] for r in batch.overlapping_zones(spark, sf0001).collect()}
    for a, b in combinations(sorted(rings), 2):
        area = exactly(rings[a], rings[b])
        assert got.get((a, b), 0.0) == pytest.approx(area if area > 1e-9 else 0.0, rel=1e-6, abs=1e-14)
    assert got
