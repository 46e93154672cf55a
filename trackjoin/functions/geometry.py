"""Planar geometry as Spark column expressions.

A point is ``struct<x: double, y: double>`` with x the longitude. A zone's
rings are ``array<array<point>>``; containment follows the even-odd rule over
all rings together, so holes and separate islands need no role flags and ring
direction does not matter. A point on an edge or vertex is not inside, and a
null or NaN coordinate is inside nothing.

The test runs as Spark higher-order functions (``aggregate`` over an edge
array), so it never leaves the JVM.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_point(x: Column | str, y: Column | str) -> Column:
    """A point struct from an x (longitude) and a y (latitude) column."""
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def is_finite(c: Column | str) -> Column:
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def is_valid_position(lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
    """Non-null, finite, on the globe, and not the (0, 0) "no fix" marker."""
    x, y = _col(lon), _col(lat)
    return (
        is_finite(x)
        & is_finite(y)
        & x.between(-180.0, 180.0)
        & y.between(-90.0, 90.0)
        & ~((x == 0.0) & (y == 0.0))
    )


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two lon/lat positions in degrees.

    Null if any coordinate is null, otherwise NaN if one is NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can leave [0, 1]; least and greatest would also hide null and NaN.
    a = F.when(a.isNull() | F.isnan(a), a).otherwise(F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def zone_edges(rings: Column | str) -> Column:
    """All edges of all rings as ``array<struct<x1, y1, x2, y2>>``.

    Consecutive vertices form edges; an unclosed ring gets its closing edge;
    zero-length edges (repeated vertices) are dropped.
    """
    r = _col(rings)

    def ring_edges(ring: Column) -> Column:
        n = F.size(ring)
        inner = F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.struct(
                ring[i - 1]["x"].alias("x1"),
                ring[i - 1]["y"].alias("y1"),
                ring[i]["x"].alias("x2"),
                ring[i]["y"].alias("y2"),
            ),
        )
        inner = F.when(n >= 2, inner).otherwise(F.array().cast(_EDGES_TYPE))
        closing = F.when(
            (n >= 2) & ((ring[n - 1]["x"] != ring[0]["x"]) | (ring[n - 1]["y"] != ring[0]["y"])),
            F.array(
                F.struct(
                    ring[n - 1]["x"].alias("x1"),
                    ring[n - 1]["y"].alias("y1"),
                    ring[0]["x"].alias("x2"),
                    ring[0]["y"].alias("y2"),
                )
            ),
        ).otherwise(F.array().cast(_EDGES_TYPE))
        return F.concat(inner, closing)

    edges = F.flatten(F.transform(r, ring_edges))
    return F.filter(edges, lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"]))


_EDGES_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def ring_bounds(rings: Column | str) -> dict[str, Column]:
    """Bounding box of all vertices: xmin, ymin, xmax, ymax."""
    verts = F.flatten(_col(rings))
    return {
        "xmin": F.array_min(F.transform(verts, lambda p: p["x"])),
        "ymin": F.array_min(F.transform(verts, lambda p: p["y"])),
        "xmax": F.array_max(F.transform(verts, lambda p: p["x"])),
        "ymax": F.array_max(F.transform(verts, lambda p: p["y"])),
    }


def _odd_crossings(edges: Column, px: Column, py: Column) -> Column:
    """True when the ray to +x crosses an odd number of edges and the point
    lies on none of them (the count turns to -1 on the first edge it touches)."""

    def step(acc: Column, e: Column) -> Column:
        x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on_edge = (
            (cross == 0.0)
            & (px >= F.least(x1, x2))
            & (px <= F.greatest(x1, x2))
            & (py >= F.least(y1, y2))
            & (py <= F.greatest(y1, y2))
        )
        crosses = ((y1 > py) != (y2 > py)) & ((cross > 0.0) == (y2 > y1))
        return (
            F.when(acc < 0, acc)
            .when(on_edge, F.lit(-1))
            .otherwise(acc + crosses.cast("int"))
        )

    return F.aggregate(edges, F.lit(0), step, lambda acc: (acc > 0) & (acc % 2 == 1))


def band_of(v: Column, lo: Column, height: Column, nbands: Column) -> Column:
    """Band index of a y value, clamped to [0, nbands - 1].

    Edges and points use this same monotonic function, so a point whose y lies
    in an edge's y-range always falls in one of the edge's bands. A zone of
    zero height (a degenerate sliver) has a single band.
    """
    raw = F.floor(F.try_divide(v - lo, height))
    b = F.least(F.greatest(raw, F.lit(0)), (nbands - 1).cast("long"))
    return F.coalesce(b, F.lit(0)).cast("int")


def banded_edges(edges: Column, ymin: Column, ymax: Column, nbands: Column) -> Column:
    """Edges bucketed into ``nbands`` horizontal bands of the zone's box.

    An edge is copied into every band its y-range overlaps. A containment test
    then looks only at the few edges of one band instead of the whole ring.
    """
    height = (ymax - ymin) / nbands
    return F.transform(
        F.sequence(F.lit(0), nbands - 1),
        lambda b: F.filter(
            edges,
            lambda e: (band_of(F.least(e["y1"], e["y2"]), ymin, height, nbands) <= b)
            & (band_of(F.greatest(e["y1"], e["y2"]), ymin, height, nbands) >= b),
        ),
    )


def contains(zone: Column, px: Column, py: Column, first_band: Column | int = 0) -> Column:
    """True when the zone strictly contains (px, py); see the module rules.

    ``zone`` is a struct with ``xmin, ymin, xmax, ymax``, ``nbands`` and
    ``bands`` (see :func:`banded_edges`). The strict box test runs first: it is
    cheap, it rejects most candidates, and it rejects NaN coordinates (Spark
    orders NaN above every number). Only the edges of the point's band are
    examined; edges outside it can neither cross the ray nor touch the point.
    ``first_band`` is the number of the first band that ``bands`` holds.
    """
    in_box = (px > zone["xmin"]) & (px < zone["xmax"]) & (py > zone["ymin"]) & (py < zone["ymax"])
    height = (zone["ymax"] - zone["ymin"]) / zone["nbands"]
    band = F.get(zone["bands"], band_of(py, zone["ymin"], height, zone["nbands"]) - first_band)
    return F.when(in_box, _odd_crossings(band, px, py)).otherwise(F.lit(False))


def zone_struct(rings: Column | str) -> Column:
    """Box, band count and banded edges of a polygon given by its rings."""
    b = ring_bounds(rings)
    edges = zone_edges(rings)
    nbands = F.least(F.greatest(F.ceil(F.size(edges) / 2).cast("int"), F.lit(1)), F.lit(64))
    return F.struct(
        b["xmin"].alias("xmin"),
        b["ymin"].alias("ymin"),
        b["xmax"].alias("xmax"),
        b["ymax"].alias("ymax"),
        nbands.alias("nbands"),
        banded_edges(edges, b["ymin"], b["ymax"], nbands).alias("bands"),
    )


def within(point: Column, rings: Column) -> Column:
    """Row-wise test: does the polygon given by ``rings`` contain ``point``?"""
    return F.coalesce(contains(zone_struct(rings), point["x"], point["y"]), F.lit(False))


def cell_of(v: Column, size: float) -> Column:
    """Grid cell index of a finite coordinate; null otherwise.

    Coordinates beyond the range of the index share its first or last cell.
    """
    return F.when(is_finite(v), F.floor(v / F.lit(size)))


__all__ = [
    "EARTH_RADIUS_M",
    "cell_of",
    "contains",
    "haversine_m",
    "is_finite",
    "is_valid_position",
    "make_point",
    "ring_bounds",
    "zone_struct",
    "within",
    "zone_edges",
]
