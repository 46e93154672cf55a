"""Journeys that followed the same route, whatever their ids and times.

Two journeys are as far apart as two travellers must at least be at some moment
when both go their whole way, never back, and each may wait (the discrete Fréchet
distance). So their starts, their ends and the outermost points of both in every
direction are no farther apart. Pairs are found by these few numbers per journey;
only pairs that pass get to compare their paths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackjoin.functions.cubes import AXES, LEAST_SIDE, apart_squared, cube_of, cubes_near, in_space
from trackjoin.functions.geometry import EARTH_RADIUS_M
from trackjoin.operators.copresence import UNPROVISIONED_ID
from trackjoin.operators.sequences import usable_instants
from trackjoin.operators.trips import track_runs
from trackjoin.session import checkpoint_root

#: Cubes that pair starts and ends are this much wider than the greatest distance.
_WIDER = 8


def route_distance(a: np.ndarray, b: np.ndarray, most: float) -> float | None:
    """Discrete Fréchet distance in metres of two paths, or None if above ``most``.

    Paths are rows of longitude and latitude in degrees. The search takes together
    all pairs of positions that are as many steps from the start, and goes on only
    from pairs that can be reached within ``most``. So it needs memory for one path,
    and time only for places where the routes run together.
    """
    # Half angles; b runs backwards, so that positions as many steps from the start face each other.
    (x1, y1), (x2, y2) = np.radians(a).T / 2, np.radians(b)[::-1].T / 2
    c1, c2 = np.cos(2 * y1), np.cos(2 * y2)
    n, m = len(a), len(b)
    # Haversines grow with the distance, so only the last one is turned into metres. The margin covers rounding.
    bound = np.sin(min(most / (2 * EARTH_RADIUS_M), np.pi / 2)) ** 2 * (1 + 1e-9)
    # By position of a, shifted by one: what this step, the last and the one before reached.
    steps = [np.full(n + 1, np.inf) for _ in range(3)]
    written = [slice(0, 0)] * 3
    low, high, lower, higher = 0, 0, n, -1
    for step in range(n + m - 1):
        now, last, before = (steps[(step - back) % 3] for back in range(3))
        now[written[step % 3]] = np.inf
        start, stop = max(low, step - m + 1), min(high, step, n - 1) + 1
        first, final = n, -1
        if start < stop:
            i, j = slice(start, stop), slice(start + m - 1 - step, stop + m - 1 - step)
            after = slice(start + 1, stop + 1)
            away = np.sin(y2[j] - y1[i]) ** 2 + c1[i] * c2[j] * np.sin(x2[j] - x1[i]) ** 2
            came = np.maximum(away, np.minimum(np.minimum(last[i], last[after]), before[i])) if step else away
            came[away > bound] = np.inf
            now[after] = came
            reached = np.flatnonzero(came < np.inf)
            if len(reached):
                first, final = start + int(reached[0]), start + int(reached[-1])
        written[step % 3] = slice(start + 1, max(start, stop) + 1)
        if max(final, higher) < 0:
            return None
        low, high, lower, higher = min(first, lower + 1), max(final, higher) + 1, first, final
    metres = float(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(min(now[n], 1.0))))
    return metres if np.isfinite(now[n]) and metres <= most else None


def _journeys(fixes: DataFrame, max_gap: float, min_instants: int) -> tuple[DataFrame, DataFrame]:
    """Instants by journey, and per journey its ends and outermost points in space."""
    instants = usable_instants(fixes.where(F.col("id") != UNPROVISIONED_ID))
    runs = track_runs(instants, lambda metres, seconds: seconds <= max_gap).select("id", "run", "ts", "lon", "lat")
    at = runs.withColumn("at", in_space("lon", "lat"))
    outline = at.groupBy("id", "run").agg(
        F.count(F.lit(1)).alias("instants"),
        F.min_by("at", "ts").alias("first"),
        F.max_by("at", "ts").alias("last"),
        *[how(f"at.{axis}").alias(f"{name}_{axis}") for name, how in (("low", F.min), ("high", F.max)) for axis in AXES],
    )
    return runs, outline.where(F.col("instants") >= min_instants).drop("instants")


def _paths(runs: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Paths of the journeys on one side of ``pairs``, as lists of coordinates in time order."""
    wanted = pairs.select(F.col(f"{side}_id").alias("id"), F.col(f"{side}_run").alias("run")).distinct()
    path = F.array_sort(F.collect_list(F.struct("ts", "lon", "lat")))
    return (
        runs.join(wanted, ["id", "run"])
        .groupBy(F.col("id").alias(f"{side}_id"), F.col("run").alias(f"{side}_run"))
        .agg(path.alias("path"))
        .select(f"{side}_id", f"{side}_run", *[F.col(f"path.{c}").alias(f"{side}_{c}") for c in ("lon", "lat")])
    )


def similar_tracks(
    fixes: DataFrame, others: DataFrame, max_gap: float = 300.0, min_instants: int = 10, max_metres: float = 200.0
) -> DataFrame:
    """Pairs of journeys, one from each table, that are at most ``max_metres`` apart.

    A journey is a run of an object's usable instants at most ``max_gap`` seconds
    apart, with at least ``min_instants`` of them; objects without a provisioned id
    have none. Returns ``a_id, a_start, b_id, b_start, metres``.
    """
    checkpoint_root(fixes.sparkSession)
    runs_a, a = _journeys(fixes, max_gap, min_instants)
    runs_b, b = _journeys(others, max_gap, min_instants)
    reach = max_metres + 0.01  # covers rounding
    side = max(_WIDER * reach, LEAST_SIDE)
    a = a.select(*[F.col(c).alias(f"a_{c}") for c in a.columns])
    b = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns], cube_of(F.col("first"), side).alias("from"), cube_of(F.col("last"), side).alias("to"))
    a = a.withColumn("from", F.explode(cubes_near(F.col("a_first"), reach, side)))
    a = a.withColumn("to", F.explode(cubes_near(F.col("a_last"), reach, side)))
    pairs = a.join(b, ["from", "to"])
    for end in ("first", "last"):
        pairs = pairs.where(apart_squared(F.col(f"a_{end}"), F.col(f"b_{end}")) <= reach * reach)
    for bound in (f"{name}_{axis}" for name in ("low", "high") for axis in AXES):
        pairs = pairs.where(F.abs(F.col(f"a_{bound}") - F.col(f"b_{bound}")) <= reach)
    pairs = pairs.select("a_id", "a_run", "b_id", "b_run").checkpoint()

    @F.pandas_udf("double")
    def distance(a_lon: pd.Series, a_lat: pd.Series, b_lon: pd.Series, b_lat: pd.Series) -> pd.Series:
        return pd.Series(
            [route_distance(np.column_stack(r[:2]), np.column_stack(r[2:]), max_metres) for r in zip(a_lon, a_lat, b_lon, b_lat)],
            dtype="float64",
        )

    return (
        pairs.join(_paths(runs_a, pairs, "a"), ["a_id", "a_run"])
        .join(_paths(runs_b, pairs, "b"), ["b_id", "b_run"])
        .select(
            "a_id", F.col("a_run").alias("a_start"), "b_id", F.col("b_run").alias("b_start"),
            distance("a_lon", "a_lat", "b_lon", "b_lat").alias("metres"),
        )
        .where("metres is not null")
    )
