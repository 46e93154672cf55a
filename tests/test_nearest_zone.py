"""The closest zone, against the distance to every edge of the layer."""

import math
from collections import defaultdict

import pytest

from tests.compare import duck
from trackjoin.operators.nearest import fitting_cell, nearest_zone
from trackjoin.operators.spatial import zone_index
from trackjoin.plans import batch
from trackjoin.plans import reference_sql as R


def key(row):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


def test_equals_the_distance_to_every_edge(spark, sf0001):
    want = defaultdict(list)
    for id_, ts, lon, lat, metres, zones in duck(sf0001).execute(R.CLOSEST_ZONES).fetchall():
        want[id_, ts and round(ts.timestamp() * 1e6), lon, lat].append((metres, set(zones)))
    got = batch.nearest_zone(spark, sf0001).collect()
    assert len(got) == sum(map(len, want.values())) > 100
    for r in got:
        metres, zones = want[r["id"], r["ts"] and round(r["ts"].timestamp() * 1e6), r["lon"], r["lat"]][0]
        assert r["metres"] == pytest.approx(metres, rel=1e-7, abs=1e-5) and r["zone_id"] in zones


def square(x, y, size):
    x, y, size = map(float, (x, y, size))
    return [[(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]]


@pytest.mark.parametrize("cell", [0.01, 4.0])
def test_far_positions_and_odd_layers(spark, cell):
    shapes = {1: square(10, 10, 0.1), 2: square(10.3, 10, 0.02), 3: square(-170, -60, 8), 4: square(179, 80, 30), 5: square(3, 3, 0)}
    shapes[6] = square(20, 20, 5) + square(21, 21, 3)
    zones = spark.createDataFrame(list(shapes.items()), "zone_id long, rings array<array<struct<x: double, y: double>>>")
    places = [(10.2, 10.05), (10.1, 10.05), (-179.0, -89.9), (170.0, 90.0), (0.0, 1e-9), (60.0, -30.0), (22.5, 22.5), (15.0, 10.0), (10.26, 10.01)]
    rows = [(i, x, y) for i, (x, y) in enumerate(places)]
    rows += [(90, 10.05, 10.05), (91, None, 1.0), (92, float("nan"), 1.0), (93, 0.0, 0.0), (94, 10.0, 99.0), (None, 10.2, 10.05)]
    fixes = spark.createDataFrame(rows, "id long, lon double, lat double")
    got = {r["id"]: r for r in nearest_zone(fixes, zones, zone_index(zones), cell).collect()}
    assert set(got) == {*range(len(places)), None}
    for i, (x, y) in enumerate(places):
        degree = 6371008.8 * math.pi / 180
        wide = math.cos(math.radians(y)) * degree
        best = {}
        for zone, rings in shapes.items():
            for ring in rings:
                for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                    ax, ay, dx, dy = (x1 - x) * wide, (y1 - y) * degree, (x2 - x1) * wide, (y2 - y1) * degree
                    if (x1, y1) != (x2, y2):
                        square_sum = dx * dx + dy * dy
                        t = min(max(-(ax * dx + ay * dy) / square_sum, 0), 1) if square_sum else 0
                        best[zone] = min(best.get(zone, math.inf), math.hypot(ax + t * dx, ay + t * dy))
        assert got[i]["metres"] == pytest.approx(min(best.values()), rel=1e-9, abs=1e-6)
        assert best[got[i]["zone_id"]] == pytest.approx(min(best.values()), abs=1e-6)


def test_layer_without_edges(spark):
    zones = spark.createDataFrame([], "zone_id long, rings array<array<struct<x: double, y: double>>>")
    fixes = spark.createDataFrame([(1, 5.0, 5.0)], "id long, lon double, lat double")
    assert [tuple(r) for r in nearest_zone(fixes, zones, zone_index(zones)).collect()] == [(1, 5.0, 5.0, None, None)]


def test_crowded_layers_get_smaller_cells(spark):
    def layer(n):
        """``n`` by ``n`` squares on the same ground."""
        squares = [(i * n + j, square(10 + i * 0.1 / n, 10 + j * 0.1 / n, 0.09 / n)) for i in range(n) for j in range(n)]
        return spark.createDataFrame(squares, "zone_id long, rings array<array<struct<x: double, y: double>>>")

    wide, narrow = fitting_cell(layer(20)), fitting_cell(layer(40))
    assert wide / narrow == pytest.approx(2, rel=0.3)
    assert fitting_cell(layer(1)) == 0.01
