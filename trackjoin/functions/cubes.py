"""Positions in space, and cubes that find what lies near them.

A position on the globe becomes a point in metres from the corner of a box around
the Earth. There, longitudes do not shrink towards the poles and nothing wraps at
the antimeridian. A straight line between two such points is never longer than the
way over the ground, so whatever is near on the ground is near here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackjoin.functions.geometry import EARTH_RADIUS_M

AXES = ("x", "y", "z")
#: Numbers of cubes along one side of the box are kept below two to this power.
_BITS = 17
#: The smallest cube side that the numbering allows.
LEAST_SIDE = 2 * EARTH_RADIUS_M / ((1 << _BITS) - 2)


def in_space(lon: Column | str, lat: Column | str) -> Column:
    """``struct<x, y, z>`` in metres, all from 0 to the Earth's diameter."""
    east, north = F.radians(lon), F.radians(lat)
    parts = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    return F.struct(*[(EARTH_RADIUS_M * (part + 1)).alias(axis) for axis, part in zip(AXES, parts)])


def apart_squared(a: Column, b: Column) -> Column:
    """Square of the straight distance between two points in space."""
    x, y, z = (a[axis] - b[axis] for axis in AXES)
    return x * x + y * y + z * z


def _number(x: Column, y: Column, z: Column) -> Column:
    return (x * (1 << _BITS) + y) * (1 << _BITS) + z


def cube_of(point: Column, side: Column | float) -> Column:
    """Number of the cube with sides of ``side`` metres that holds ``point``."""
    return _number(*[F.floor(point[axis] / side) for axis in AXES])


def cubes_near(point: Column, radius: Column | float, side: Column | float) -> Column:
    """Numbers of all cubes that a ball around ``point`` touches: up to eight if they are wider than it."""

    def reach(axis: str) -> Column:
        first = F.greatest(F.floor((point[axis] - radius) / side), F.lit(0))
        last = F.least(F.floor((point[axis] + radius) / side), F.lit((1 << _BITS) - 1))
        return F.sequence(first, last)

    return F.flatten(
        F.transform(
            reach("x"),
            lambda x: F.flatten(F.transform(reach("y"), lambda y: F.transform(reach("z"), lambda z: _number(x, y, z)))),
        )
    )
