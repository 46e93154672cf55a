"""Containment rules on small hand-made zones (even-odd over all rings)."""

import math

import pytest
from pyspark.sql import functions as F

from trackjoin.functions.geometry import haversine_m, is_valid_position, within
from trackjoin.operators.spatial import build_zone_index, join_within, locate, zone_ids


def square(x0, y0, x1, y1):
    return [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]


# Local shapes in units of 1: a rectangle, a diamond, an L, a square with a hole, two islands.
SHAPES = {
    0: [square(0, 0, 80, 64)],
    1: [[(32, 0), (0, 32), (32, 64), (64, 32), (32, 0)]],
    2: [[(0, 0), (0, 64), (32, 64), (32, 32), (64, 32), (64, 0), (0, 0)]],
    3: [square(0, 0, 64, 64), [(16, 16), (48, 16), (48, 48), (16, 48), (16, 16)]],
    4: [square(0, 0, 24, 24), square(40, 40, 64, 64)],
}

NAN = float("nan")
# (shape, x, y, expected inside)
CASES = [
    (0, 10, 10, True), (0, 81, 10, False), (0, None, 10, False), (0, 10, NAN, False), (0, NAN, 10, False),
    (0, 0, 10, False), (0, 10, 64, False), (0, 80, 64, False),
    (1, 32, 32, True), (1, -1, 32, False), (1, 2, 2, False), (1, 16, 16, False),
    (2, 16, 32, True), (2, 48, 48, False),
    (3, 8, 16, True), (3, 32, 32, False), (3, 16, 32, False),
    (4, 50, 50, True), (4, 32, 32, False),
]


def zones_df(spark, reverse=False):
    rows = []
    for zid, rings in SHAPES.items():
        rs = [list(reversed(r)) if reverse else r for r in rings]
        rows.append((zid, [[{"x": float(x), "y": float(y)} for x, y in r] for r in rs], {"name": f"z{zid}"}))
    return spark.createDataFrame(rows, "zone_id long, rings array<array<struct<x:double,y:double>>>, metadata map<string,string>")


def points_df(spark):
    rows = [(i, s, None if x is None else float(x), float(y)) for i, (s, x, y, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "case long, shape long, lon double, lat double")


@pytest.mark.parametrize("reverse", [False, True])
def test_within_row_by_row(spark, reverse):
    z = zones_df(spark, reverse)
    got = {
        r["case"]: r["inside"]
        for r in points_df(spark)
        .join(z, F.col("shape") == F.col("zone_id"))
        .select("case", within(F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")), F.col("rings")).alias("inside"))
        .collect()
    }
    assert got == {i: c[3] for i, c in enumerate(CASES)}


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("cell_size,broadcast_bytes", [(None, 1 << 30), (3.0, 1 << 30), (200.0, 0), (1.0, 0)])
def test_locate_matches_cases(spark, reverse, cell_size, broadcast_bytes):
    idx = build_zone_index(zones_df(spark, reverse), cell_size=cell_size, broadcast_bytes=broadcast_bytes)
    rows = locate(points_df(spark), idx).select("case", "shape", zone_ids().alias("ids")).collect()
    for r in rows:
        assert (r["shape"] in r["ids"]) == CASES[r["case"]][3], r


def test_join_keeps_repeats_and_overlaps(spark):
    # Two identical rows inside four overlapping zones (0, 2, 3 and the first
    # island of 4) give eight rows.
    z = zones_df(spark)
    pts = spark.createDataFrame([(1, 10.0, 10.0), (1, 10.0, 10.0)], "id long, lon double, lat double")
    idx = build_zone_index(z, keep=["metadata"])
    out = join_within(pts, idx).collect()
    assert sorted(r["zone_id"] for r in out) == [0, 0, 2, 2, 3, 3, 4, 4]
    assert {r["metadata"]["name"] for r in out} == {"z0", "z2", "z3", "z4"}


def test_multilevel_index_holds_huge_zone(spark):
    rows = [
        (1, [[{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 1000.0}, {"x": 1000.0, "y": 1000.0}, {"x": 1000.0, "y": 0.0}]]),
        (2, [[{"x": 1.0, "y": 1.0}, {"x": 1.0, "y": 2.0}, {"x": 2.0, "y": 2.0}, {"x": 2.0, "y": 1.0}]]),
    ]
    z = spark.createDataFrame(rows, "zone_id long, rings array<array<struct<x:double,y:double>>>")
    idx = build_zone_index(z, cell_size=0.5, max_cells=16)
    assert len(idx.levels) == 2
    pts = spark.createDataFrame([(1.5, 1.5), (500.0, 500.0), (2000.0, 1.0)], "lon double, lat double")
    got = sorted((r["lon"], tuple(r["ids"])) for r in locate(pts, idx).select("lon", zone_ids().alias("ids")).collect())
    assert got == [(1.5, (1, 2)), (500.0, (1,)), (2000.0, ())]


def test_haversine_and_validity(spark):
    row = spark.range(1).select(
        haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("m"),
        is_valid_position(F.lit(0.0), F.lit(0.0)).alias("zero"),
        is_valid_position(F.lit(181.0), F.lit(0.0)).alias("far"),
        is_valid_position(F.lit(116.4), F.lit(39.9)).alias("ok"),
    ).first()
    assert math.isclose(row["m"], 6_371_008.8 * math.pi / 180, rel_tol=1e-12)
    assert (row["zero"], row["far"], row["ok"]) == (False, False, True)


def test_degenerate_zones_do_not_fail(spark):
    rows = [
        (1, [[{"x": 0.0, "y": 1.0}, {"x": 2.0, "y": 1.0}, {"x": 0.0, "y": 1.0}]]),
        (2, [[{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 2.0}, {"x": 2.0, "y": 2.0}, {"x": 2.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]]),
        (3, [[{"x": 5.0, "y": 5.0}]]),
        (4, []),
    ]
    z = spark.createDataFrame(rows, "zone_id long, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([(1.0, 1.0), (0.5, 0.5), (5.0, 5.0)], "lon double, lat double")
    got = {r["lon"]: list(r["ids"]) for r in locate(pts, build_zone_index(z)).select("lon", zone_ids().alias("ids")).collect()}
    assert got == {1.0: [2], 0.5: [2], 5.0: []}


def test_distance_of_missing_positions(spark):
    row = spark.sql("select double('NaN') as n, cast(null as double) as m, 1.0D as x").select(
        haversine_m(F.col("m"), F.col("x"), F.col("n"), F.col("x")),
        haversine_m(F.col("x"), F.col("x"), F.col("n"), F.col("x")),
        haversine_m(F.col("x"), F.col("x"), F.col("x"), F.col("x")),
    ).first()
    assert row[0] is None and row[1] != row[1] and row[2] == 0
