"""The closest zone of every position, however far away it is.

Positions and zone edges fall into the cells of a square grid. From coarse to
fine cells, every cell that holds positions keeps only the edge cells that can
hold the closest edge of one of them: those no farther than the farthest point of
the best one. So a lone position far outside the layer meets a few edges at its
rim, never the whole layer, and no radius has to be guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.functions.geometry import EARTH_RADIUS_M, is_valid_position
from trackjoin.operators.spatial import DEFAULT_BROADCAST_BYTES, ZoneIndex, locate, zone_edge_rows
from trackjoin.session import checkpoint_root

#: Metres in one degree of latitude.
DEGREE_M = EARTH_RADIUS_M * 3.141592653589793 / 180
# A cell is split into 8 by 8 cells of the next finer level.
_BITS = 3
#: The widest cells that are chosen, in degrees, and how many edges one should hold.
WIDEST_CELL = 0.01
EDGES_PER_CELL = 16


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size))


def _edge_cells(zones: DataFrame, size: float) -> DataFrame:
    """Every edge in each cell it may touch; ``sure`` where it certainly does.

    Long edges are followed in pieces of one cell, so they miss the cells of
    their bounding box that they pass at a distance.
    """
    x1, y1, dx, dy = F.col("x1"), F.col("y1"), F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    pieces = F.greatest(F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / size), F.lit(1))
    parts = zone_edge_rows(zones).withColumn("_n", pieces).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    ends = [(x1 + dx * t, y1 + dy * t) for t in (F.col("_i") / F.col("_n"), (F.col("_i") + 1) / F.col("_n"))]
    margin = size * 1e-6

    def span(a: Column, b: Column) -> Column:
        return F.sequence(_cell(F.least(a, b) - margin, size), _cell(F.greatest(a, b) + margin, size))

    return (
        parts.withColumn("cx", F.explode(span(ends[0][0], ends[1][0])))
        .withColumn("cy", F.explode(span(ends[0][1], ends[1][1])))
        .withColumn("sure", (F.col("cx") == _cell(ends[0][0], size)) & (F.col("cy") == _cell(ends[0][1], size)))
        .select("cx", "cy", "sure", "zone_id", "x1", "y1", "x2", "y2")
    )


def fitting_cell(zones: DataFrame) -> float:
    """Cell size at which an edge shares its cell with about ``EDGES_PER_CELL`` others.

    A layer with more zones on the same ground gets smaller cells, so a position
    meets as many edges as before.
    """
    held = _edge_cells(zones, WIDEST_CELL).groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    crowd = held.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    return WIDEST_CELL * min(1.0, (EDGES_PER_CELL / max(crowd, 1.0)) ** 0.5)


def _bounds(size: float, low_y: int) -> tuple[Column, Column]:
    """Least and greatest distance, in degrees of latitude, between a position in
    cell (qx, qy) and a point in cell (cx, cy), both of ``size``."""
    across, up = F.abs(F.col("qx") - F.col("cx")), F.abs(F.col("qy") - F.col("cy"))
    south = F.col("qy") * size + low_y
    lats = [F.greatest(F.least(y, F.lit(90.0)), F.lit(-90.0)) for y in (south, south + size)]
    narrow, wide = (pick(*(F.cos(F.radians(y)) for y in lats)) for pick in (F.least, F.greatest))
    wide = F.when((lats[0] <= 0) & (lats[1] >= 0), 1.0).otherwise(wide)
    gap = [F.greatest(d - 1, F.lit(0)) * size for d in (across, up)]
    reach = [(d + 1) * size for d in (across, up)]
    return F.hypot(gap[0] * narrow, gap[1]), F.hypot(reach[0] * wide, reach[1])


def _within_reach(pairs: DataFrame, size: float) -> DataFrame:
    """``pairs`` of a cell (qx, qy) and an edge without edges closest to no position in the cell.

    Seen from the cell's centre, a closest edge is farther than the best one by a
    diagonal of the cell at most. Degrees of longitude differ in width within a
    cell, which stretches distances by the ratio of its narrowest to its widest.
    """
    lon, lat = (F.col("qx") + 0.5) * size, (F.col("qy") + 0.5) * size
    widths = [F.cos(F.radians(F.least(F.abs(lat) + away * size, F.lit(90.0)))) for away in (0.51, -0.51)]
    stretch = F.coalesce(F.try_divide(widths[1], widths[0]), F.lit(float("inf")))
    away = F.sqrt(_squared_m(F.struct("x1", "y1", "x2", "y2"), lon, lat))
    best = F.min("_away").over(Window.partitionBy("qx", "qy"))
    reach = (F.col("_best") + 2**0.5 * size * DEGREE_M) * stretch * stretch * (1 + 1e-9)
    return pairs.withColumn("_away", away).withColumn("_best", best).where(F.col("_away") <= reach)


def _candidates(places: DataFrame, edges: DataFrame, size: float) -> DataFrame:
    """For each cell (qx, qy) of ``places``, the edges that may be closest to a position in it."""
    both = places.select("qx", "qy").union(edges.select("cx", "cy"))
    x0, x1, y0, y1 = both.agg(F.min("qx"), F.max("qx"), F.min("qy"), F.max("qy")).first()
    if x0 is None:
        x0 = x1 = y0 = y1 = 0
    levels = -(-max(x1 - x0, y1 - y0, 1).bit_length() // _BITS)
    own = places.select((F.col("qx") - x0).alias("qx"), (F.col("qy") - y0).alias("qy"))
    held = edges.groupBy((F.col("cx") - x0).alias("cx"), (F.col("cy") - y0).alias("cy")).agg(F.max("sure").alias("sure"))
    pairs = places.sparkSession.range(1).select(*(F.lit(0).cast("long").alias(c) for c in ("px", "py", "ox", "oy")))
    for level in range(levels - 1, -1, -1):
        def at(c: str, bits: int = level * _BITS) -> Column:
            return F.shiftright(c, bits)

        q = own.select(at("qx").alias("qx"), at("qy").alias("qy")).distinct()
        d = held.groupBy(at("cx").alias("cx"), at("cy").alias("cy")).agg(F.max("sure").alias("sure"))
        near, far = _bounds(size * (1 << level * _BITS), y0 * size)
        best = F.min(F.when(F.col("sure"), F.col("_far"))).over(Window.partitionBy("qx", "qy"))
        pairs = (
            pairs.join(q, (at("qx", _BITS) == F.col("px")) & (at("qy", _BITS) == F.col("py")))
            .join(d, (at("cx", _BITS) == F.col("ox")) & (at("cy", _BITS) == F.col("oy")))
            .withColumn("_far", far)
            .withColumn("_best", best)
            .where(near <= F.col("_best") * (1 + 1e-9))
            .select(F.col("qx").alias("px"), F.col("qy").alias("py"), F.col("cx").alias("ox"), F.col("cy").alias("oy"))
        )
    kept = pairs.select((F.col("px") + x0).alias("qx"), (F.col("py") + y0).alias("qy"), (F.col("ox") + x0).alias("cx"), (F.col("oy") + y0).alias("cy"))
    edge = ["zone_id", "x1", "y1", "x2", "y2"]
    # Few bytes become many rows here, so every core gets a share.
    kept = kept.repartition(places.sparkSession.sparkContext.defaultParallelism)
    found = kept.join(edges, ["cx", "cy"]).select("qx", "qy", *edge).distinct()
    return _within_reach(found, size).groupBy("qx", "qy").agg(F.collect_list(F.struct(*edge)).alias("edges"))


def _squared_m(e: Column, lon: Column, lat: Column) -> Column:
    """Squared distance to an edge in the plane that touches the globe at ``lat``."""
    wide = F.cos(F.radians(lat)) * DEGREE_M
    ax, ay = (e["x1"] - lon) * wide, (e["y1"] - lat) * DEGREE_M
    dx, dy = (e["x2"] - e["x1"]) * wide, (e["y2"] - e["y1"]) * DEGREE_M
    along = F.coalesce(F.try_divide(-(ax * dx + ay * dy), dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.least(along, F.lit(1.0)), F.lit(0.0))
    return F.pow(ax + along * dx, F.lit(2.0)) + F.pow(ay + along * dy, F.lit(2.0))


def nearest_zone(
    fixes: DataFrame,
    zones: DataFrame,
    index: ZoneIndex,
    cell_size: float | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """For every fix with a valid position in no zone: the closest zone and its distance.

    Adds ``zone_id`` and ``metres`` (to the closest point of the zone's edges; both
    null for a layer without edges). ``cell_size``, in degrees, sets how finely edges
    are told apart, by default as :func:`fitting_cell` says; results do not depend on it.
    """
    cell_size = cell_size or fitting_cell(zones)
    checkpoint_root(fixes.sparkSession)
    valid = fixes.where(is_valid_position())
    x, y = _cell(F.col("lon"), cell_size), _cell(F.col("lat"), cell_size)
    edges = _edge_cells(zones, cell_size).checkpoint()
    near = _candidates(valid.select(x.alias("qx"), y.alias("qy")).distinct().checkpoint(), edges, cell_size).checkpoint()
    held = near.agg(F.coalesce(F.sum(F.size("edges") * 40 + 32), F.lit(0))).first()[0]
    near = F.broadcast(near) if held <= broadcast_bytes else near
    outside = locate(valid, index, out="__zones").where(F.size("__zones") == 0).drop("__zones")
    # Edges as rows, not as an array per fix: their distances then run as generated code.
    pairs = (
        outside.withColumn("__row", F.monotonically_increasing_id())
        .join(near, (x == F.col("qx")) & (y == F.col("qy")), "left")
        .select("__row", *fixes.columns, F.explode_outer("edges").alias("__edge"))
        .withColumn("__squared", _squared_m(F.col("__edge"), F.col("lon"), F.col("lat")))
    )
    return (
        pairs.groupBy("__row", *fixes.columns)
        .agg(F.min_by("__edge.zone_id", "__squared").alias("zone_id"), F.min("__squared").alias("__squared"))
        .select(*fixes.columns, "zone_id", F.sqrt("__squared").alias("metres"))
    )
