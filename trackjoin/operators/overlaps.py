"""Ground that two zones share.

A horizontal line crosses the edges of a zone in an order that changes only at
vertices and crossings. Between two such heights every part is a trapezoid, whose
area is its height times its width half-way. Holes, islands and any ring
direction follow from counting crossings, as everywhere in this library.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackjoin.operators.spatial import zone_edge_rows
from trackjoin.session import checkpoint_root

# Entries of a table (heights by edges) that is held at a time.
_BLOCK = 1 << 22


def _crossing_heights(edges: np.ndarray) -> np.ndarray:
    """Heights at which two of the ``edges`` cross (rows of x1, y1, x2, y2)."""
    x, y = edges[:, 0], edges[:, 1]
    dx, dy = edges[:, 2] - x, edges[:, 3] - y
    found = []
    block = max(1, _BLOCK // max(len(edges), 1))
    for at in range(0, len(edges), block):
        i = slice(at, at + block)
        cross = dx[i, None] * dy - dy[i, None] * dx
        with np.errstate(divide="ignore", invalid="ignore"):
            along = ((x - x[i, None]) * dy - (y - y[i, None]) * dx) / cross
            other = ((x - x[i, None]) * dy[i, None] - (y - y[i, None]) * dx[i, None]) / cross
            hit = (along >= 0) & (along <= 1) & (other >= 0) & (other <= 1)
        found.append((y[i, None] + along * dy[i, None])[hit])
    return np.concatenate(found) if found else np.zeros(0)


def common_area(shapes: list[np.ndarray]) -> float:
    """Area of the points that lie in every one of ``shapes``, each given by its edges."""
    low = max((s[:, [1, 3]].min() for s in shapes if len(s)), default=0.0)
    high = min((s[:, [1, 3]].max() for s in shapes if len(s)), default=0.0)
    of = np.concatenate([np.full(len(s), n) for n, s in enumerate(shapes)])
    edges = np.concatenate(shapes)
    lows, highs = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    used = (lows < highs) & (highs > low) & (lows < high)
    edges, of, lows, highs = edges[used], of[used], lows[used], highs[used]
    if low >= high or len(set(of.tolist())) < len(shapes):
        return 0.0
    heights = np.unique(np.clip(np.concatenate((lows, highs, _crossing_heights(edges))), low, high))
    slope = (edges[:, 2] - edges[:, 0]) / (edges[:, 3] - edges[:, 1])
    total, block = 0.0, max(1, _BLOCK // len(edges))
    for at in range(0, len(heights) - 1, block):
        ends = heights[at : at + block + 1]
        middle = (ends[:-1] + ends[1:]) / 2
        met = (lows < middle[:, None]) & (highs > middle[:, None])
        x = np.where(met, edges[:, 0] + (middle[:, None] - edges[:, 1]) * slope, np.inf)
        order = np.argsort(x, axis=1, kind="stable")
        x, met = np.take_along_axis(x, order, 1), np.take_along_axis(met, order, 1)
        inside = np.ones(x.shape, bool)
        for n in range(len(shapes)):
            inside &= np.cumsum(met & (of[order] == n), axis=1) % 2 == 1
        width = np.diff(np.where(met, x, x.max(where=met, initial=-np.inf, axis=1)[:, None]), axis=1)
        total += float((np.where(inside[:, :-1], width, 0).sum(1) * np.diff(ends)).sum())
    return total


def shared_area(*edges: Column) -> Column:
    """:func:`common_area` of edge arrays, in the square of their unit."""

    @F.arrow_udf("double")
    def areas(*columns: pa.Array) -> pa.Array:
        shapes = []
        for column in columns:
            flat, ends = column.flatten(), column.offsets.to_numpy()
            points = np.stack([flat.field(f).to_numpy() for f in range(4)], axis=1)
            shapes.append(np.split(points, (ends - ends[0])[1:-1]))
        return pa.array([common_area(list(s)) for s in zip(*shapes)] if len(columns[0]) else [], pa.float64())

    return areas(*edges)


def overlapping_zones(zones: DataFrame, min_area: float = 1e-9) -> DataFrame:
    """Pairs of zones, ``zone_a < zone_b``, that share more than ``min_area``.

    Adds ``area`` and its share of either zone. Zones meet in grid cells about as
    large as the larger of the two, so small zones far apart never meet.
    """
    checkpoint_root(zones.sparkSession)
    each = [F.struct("x1", "y1", "x2", "y2")]
    box = [f(g("x1"), g("x2")).alias(n) for n, f, g in (("west", F.least, F.min), ("east", F.greatest, F.max))]
    box += [f(g("y1"), g("y2")).alias(n) for n, f, g in (("south", F.least, F.min), ("north", F.greatest, F.max))]
    shapes = zone_edge_rows(zones).groupBy("zone_id").agg(F.collect_list(*each).alias("edges"), *box)
    shapes = shapes.withColumn("whole", shared_area(F.col("edges"))).where("whole > 0")
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    shapes = shapes.withColumn("level", F.ceil(F.log2(extent)).cast("int")).checkpoint()
    top = shapes.agg(F.max("level")).first()[0] or 0

    def placed(level: Column) -> DataFrame:
        at = shapes.select("zone_id", "west", "east", "south", "north", F.col("level").alias("own"), level.alias("level"))
        size = F.pow(F.lit(2.0), F.col("level"))
        for name, a, b in (("cx", "west", "east"), ("cy", "south", "north")):
            at = at.withColumn(name, F.explode(F.sequence(F.floor(F.col(a) / size), F.floor(F.col(b) / size))))
        return at

    larger = placed(F.col("level"))
    smaller = placed(F.explode(F.sequence(F.col("level"), F.lit(top)))).withColumnsRenamed(
        {c: f"{c}2" for c in ("zone_id", "west", "east", "south", "north", "own")}
    )
    meet = (
        (F.col("zone_id") != F.col("zone_id2"))
        & ((F.col("own") > F.col("own2")) | (F.col("zone_id") < F.col("zone_id2")))
        & (F.col("west") < F.col("east2"))
        & (F.col("west2") < F.col("east"))
        & (F.col("south") < F.col("north2"))
        & (F.col("south2") < F.col("north"))
    )
    pairs = larger.join(smaller, ["level", "cx", "cy"]).where(meet).select(
        F.least("zone_id", "zone_id2").alias("zone_a"), F.greatest("zone_id", "zone_id2").alias("zone_b")
    ).distinct()
    for side in ("a", "b"):
        shape = shapes.select(F.col("zone_id").alias(f"zone_{side}"), F.col("edges").alias(f"edges_{side}"), F.col("whole").alias(f"whole_{side}"))
        pairs = pairs.join(shape, f"zone_{side}")
    return (
        pairs.withColumn("area", shared_area(F.col("edges_a"), F.col("edges_b")))
        .where(F.col("area") > min_area)
        .select("zone_a", "zone_b", "area", *((F.col("area") / F.col(f"whole_{s}")).alias(f"share_{s}") for s in "ab"))
    )
