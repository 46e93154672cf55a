"""Zones that an object crosses between two fixes without a fix inside.

The straight line between two consecutive positions meets only the edges of the
index cells on its way. A line that starts outside a zone and first crosses a single
edge is inside after it. Where it first meets a corner or several edges at once, it is
cut at the cells and at the edges: between two neighbouring cuts it lies wholly inside
or outside, and one point there tells which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.functions.geometry import band_of, contains
from trackjoin.functions.timeparse import seconds_between
from trackjoin.operators.sequences import neighbours, usable_instants
from trackjoin.operators.spatial import ZoneIndex, locate, zone_ids
from trackjoin.session import checkpoint_root

# Parts of a line shorter than this share of it are rounding, not a passage.
SHORTEST = 1e-9
# Share of a line, an edge or a cell within which rounding may decide what is met.
NEAR = 1e-6


def _span(start: Column, step: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """Where ``start + t * step`` is between ``low`` and ``high``; nulls if it never moves."""
    a, b = F.try_divide(low - start, step), F.try_divide(high - start, step)
    return F.least(a, b), F.greatest(a, b)


def _pieces(lines: DataFrame, index: ZoneIndex, bounds: dict[int, dict[str, int]]) -> DataFrame:
    """Each line once for every cell that it meets, on every grid level."""
    levels = [
        F.struct(F.lit(level).alias("level"), F.lit(size).alias("size"), *[F.lit(bounds[level][c]).cast("long").alias(c) for c in _BOUNDS])
        for level, size in index.levels
        if level in bounds
    ]
    x, y, dx, dy, size, cx = (F.col(c) for c in ("x", "y", "dx", "dy", "size", "cx"))
    first = F.greatest(F.floor(F.least(x, x + dx) / size), F.col("left"))
    last = F.least(F.floor(F.greatest(x, x + dx) / size), F.col("right"))
    begin, end = _span(x, dx, cx * size, (cx + 1) * size)
    ya, yb = y + F.greatest(begin, F.lit(0.0)) * dy, y + F.least(end, F.lit(1.0)) * dy
    low = F.greatest(F.floor(F.least(ya, yb) / size), F.col("bottom"))
    high = F.least(F.floor(F.greatest(ya, yb) / size), F.col("top"))
    return (
        lines.select("*", F.inline(F.array(*levels)))
        .where(first <= last)
        .withColumn("cx", F.explode(F.sequence(first, last)))
        .where(low <= high)
        .withColumn("cy", F.explode(F.sequence(low, high)))
        .drop(*_BOUNDS)
    )


_BOUNDS = ("left", "right", "bottom", "top")


def _passes(zone: Column) -> Column:
    """Does the piece of the line from ``begin`` to ``end`` have a part inside ``zone``?"""
    x, y, dx, dy, begin, end = (F.col(c) for c in ("x", "y", "dx", "dy", "begin", "end"))

    def crossing(e: Column) -> Column:
        ex, ey = e["x2"] - e["x1"], e["y2"] - e["y1"]
        return F.try_divide((e["x1"] - x) * ey - (e["y1"] - y) * ex, dx * ey - dy * ex)

    met = F.filter(F.transform(F.flatten(zone["bands"]), crossing), lambda t: (t > begin) & (t < end))
    cuts = F.array_sort(F.array_distinct(F.concat(F.array(begin, end), met)))
    # zip_with pairs each cut with the next; the last has none.
    middles = F.transform(
        F.array(cuts),
        lambda c: F.zip_with(
            c, F.slice(c, 2, F.size(c)), lambda a, b: F.when(b - a > SHORTEST, (a + b) / 2)
        ),
    )[0]
    inside = F.exists(
        F.filter(middles, lambda t: t.isNotNull()), lambda t: contains(zone, x + t * dx, y + t * dy, zone["first"])
    )
    return zone["whole"] | F.coalesce(inside, F.lit(False))


def passed_zones(fixes: DataFrame, index: ZoneIndex, max_gap: float = 300.0) -> DataFrame:
    """Zones that the line between consecutive usable instants crosses, neither end inside.

    Instants are those of :func:`usable_instants`, at most ``max_gap`` seconds
    apart. A line that only touches a zone or runs along its edge does not cross
    it. Columns: ``id, from_ts, to_ts, zone_id``, each row once.
    """
    checkpoint_root(fixes.sparkSession)
    located = locate(usable_instants(fixes), index).withColumn("ids", zone_ids()).drop("zones").checkpoint()
    before = F.col("__prev")
    lines = (
        neighbours(located, ["id"], "ts", "__b", ["lon", "lat", "ids"])
        .where(seconds_between(before["o"], F.col("ts")) <= max_gap)
        .select(
            "id",
            "__b",
            before["o"].alias("from_ts"),
            F.col("ts").alias("to_ts"),
            before["lon"].alias("x"),
            before["lat"].alias("y"),
            (F.col("lon") - before["lon"]).alias("dx"),
            (F.col("lat") - before["lat"]).alias("dy"),
            F.array_union(before["ids"], "ids").alias("ends"),
        )
        .where((F.col("dx") != 0) | (F.col("dy") != 0))
    )
    bounds = {
        r["level"]: r.asDict()
        for r in index.cells.groupBy("level")
        .agg(F.min("cx").alias("left"), F.max("cx").alias("right"), F.min("cy").alias("bottom"), F.max("cy").alias("top"))
        .collect()
    }
    if not bounds:
        return lines.select("id", "from_ts", "to_ts", F.lit(None).cast("long").alias("zone_id")).where(F.lit(False))
    met = _met_zones(lines, index, bounds).checkpoint()
    found = ["id", "from_ts", "to_ts", "zone_id"]
    return met.where("plain").select(*found).union(_tested(met.where("not plain"), index, bounds).select(*found))


def _met_zones(lines: DataFrame, index: ZoneIndex, bounds: dict[int, dict[str, int]]) -> DataFrame:
    """Lines with each zone that holds neither end and has an edge that they meet.

    ``plain`` tells that the line first crosses a single edge, away from all corners,
    ends and other edges. As it starts outside, it is then inside the zone.
    """
    z, e = F.col("z"), F.col("e")
    lowest = band_of(F.least(e["y1"], e["y2"]), z["ymin"], (z["ymax"] - z["ymin"]) / z["nbands"], z["nbands"])
    edges = (
        index.cells.select("level", "cx", "cy", F.explode("cands").alias("z"))
        .where(~F.col("z.whole"))
        .select("level", "cx", "cy", "z", F.posexplode("z.bands").alias("band", "near"))
        .select("level", "cx", "cy", "z", "band", F.explode("near").alias("e"))
        # An edge stands in every band that it meets; it is taken from the first.
        .where(F.col("band") + z["first"] == F.greatest(lowest, z["first"]))
        .select("level", "cx", "cy", "z.zone_id", "e.*")
    )
    x, y, dx, dy, size = (F.col(c) for c in ("x", "y", "dx", "dy", "size"))
    x1, y1, ex, ey = F.col("x1"), F.col("y1"), F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    across = dx * ey - dy * ex
    on_line = F.try_divide((x1 - x) * ey - (y1 - y) * ex, across)
    on_edge = F.try_divide((x1 - x) * dy - (y1 - y) * dx, across)
    # An edge lies in several cells; it counts in the one where the line meets it.
    in_cell = (F.abs((x + on_line * dx) / size - F.col("cx") - 0.5) <= 0.5 + NEAR) & (
        F.abs((y + on_line * dy) / size - F.col("cy") - 0.5) <= 0.5 + NEAR
    )
    clear = on_line.between(NEAR, 1 - NEAR) & on_edge.between(NEAR, 1 - NEAR)
    line = [c for c in lines.columns if c != "ends"]
    # Lines lie by object and time bucket. With the bucket in the key, what they meet is ordered in place.
    along = Window.partitionBy(*[c for c in line if c not in ("x", "y", "dx", "dy")], "zone_id").orderBy("at", "clear")
    return (
        _pieces(lines, index, bounds)
        .join(F.broadcast(edges) if index.broadcast else edges, ["level", "cx", "cy"])
        .where(on_line.between(-NEAR, 1 + NEAR) & on_edge.between(-NEAR, 1 + NEAR) & in_cell)
        .where(~F.array_contains("ends", F.col("zone_id")))
        .select(*line, "zone_id", on_line.alias("at"), clear.alias("clear"))
        .select("*", F.row_number().over(along).alias("nth"), (F.lead("at").over(along) - F.col("at")).alias("next"))
        .where("nth = 1")
        .select(*line, "zone_id", F.coalesce(F.col("clear") & (F.col("next") > NEAR), F.lit(False)).alias("plain"))
    )


def _tested(met: DataFrame, index: ZoneIndex, bounds: dict[int, dict[str, int]]) -> DataFrame:
    """The rows of ``met`` whose line has a part inside the zone, each once."""
    across = _span(F.col("x"), F.col("dx"), F.col("cx") * F.col("size"), (F.col("cx") + 1) * F.col("size"))
    along = _span(F.col("y"), F.col("dy"), F.col("cy") * F.col("size"), (F.col("cy") + 1) * F.col("size"))
    pieces = _pieces(met, index, bounds).withColumn("begin", F.greatest(F.lit(0.0), across[0], along[0])).withColumn(
        "end", F.least(F.lit(1.0), across[1], along[1])
    )
    zones = index.cells.select("level", "cx", "cy", F.explode("cands").alias("z")).withColumn("zone_id", F.col("z.zone_id"))
    return (
        pieces.where(F.col("end") - F.col("begin") > SHORTEST)
        .join(F.broadcast(zones) if index.broadcast else zones, ["level", "cx", "cy", "zone_id"])
        .where(_passes(F.col("z")))
        .select("id", "from_ts", "to_ts", "zone_id")
        .distinct()
    )
