"""The closest other objects of every object at each of its instants.

Only objects with a position at the same moment can be close, so positions are dealt
out by time slot, once. Inside a slot a grid finds what is near: objects look into the
cubes around their own, and those that do not find enough others there look again in
cubes twice as wide. Objects in a city thus meet their street, and an object in the
desert the next town.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackjoin.functions.geometry import EARTH_RADIUS_M
from trackjoin.operators.copresence import UNPROVISIONED_ID
from trackjoin.operators.sequences import neighbours, usable_instants

#: Side in metres of the smallest cubes; fewer than 2 ** 17 lie side by side.
LEAST_SIDE = 100.0
#: The numbers of the cubes around one, itself included, relative to its own.
_AROUND = np.array([(x << 36) + (y << 18) + z for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
#: So many pairs of positions are compared at once; slots with fewer need no grid.
_PAIRS = 1 << 20
_FEW = 1 << 16


def _known_positions(fixes: DataFrame, max_age: float) -> DataFrame:
    """Each usable instant with ``since`` and ``until`` (excluded), in microseconds.

    Between them it tells where its object is.
    """
    instants = usable_instants(fixes.where(F.col("id") != UNPROVISIONED_ID))
    since = F.unix_micros("ts")
    until = F.least(F.unix_micros(F.col("__next")["o"]), since + (round(max_age * 1e6) + 1))
    return neighbours(instants, ["id"], "ts", "__b", [], prev=False, nxt=True).select(
        "id", "lon", "lat", since.alias("since"), until.alias("until")
    )


def _pairs(asking: np.ndarray, cube: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``asking`` rows, each with all rows in the cubes around its own, in parts of bounded size."""
    order = np.argsort(cube, kind="stable")
    for rows in np.array_split(asking, len(asking) * len(_AROUND) // _PAIRS + 1):
        around = cube[rows, None] + _AROUND
        first = np.searchsorted(cube[order], around)
        found = np.searchsorted(cube[order], around, "right") - first
        part = np.cumsum(found.sum(axis=1)) // _PAIRS
        for some in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(part)) + 1):
            n, start = found[some].ravel(), first[some].ravel()
            at = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
            yield np.repeat(rows[some], found[some].sum(axis=1)), order[at]


def find_closest(
    ids: np.ndarray, since: np.ndarray, until: np.ndarray, lon: np.ndarray, lat: np.ndarray, asking: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For the rows ``asking``, the ``k`` closest others that are known at their ``since``.

    Yields row numbers, ranks from 1, row numbers of the others and metres.
    """
    x, y = np.radians(lon), np.radians(lat)
    wide = np.cos(y)
    space = EARTH_RADIUS_M * (np.stack([wide * np.cos(x), wide * np.sin(x), np.sin(y)]) + 1)
    side = LEAST_SIDE
    while len(asking):
        if len(asking) * len(ids) <= _FEW:
            side = 2 * EARTH_RADIUS_M + 1
        # Numbers start at 1, so that the cubes around the outermost have their own.
        east, north, up = (space // side).astype(np.int64) + 1
        again = []
        for own, other in _pairs(asking, (east << 36) + (north << 18) + up):
            rows = own[np.flatnonzero(np.diff(own, prepend=-1))]
            known = (ids[own] != ids[other]) & (since[other] <= since[own]) & (since[own] < until[other])
            own, other = own[known], other[known]
            s = np.sin((y[other] - y[own]) / 2) ** 2 + wide[own] * wide[other] * np.sin((x[other] - x[own]) / 2) ** 2
            metres = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(s, 0, 1)))
            # Whatever is at most one side away lies in these cubes; a little less covers rounding.
            enough = np.bincount(own[metres < side * (1 - 1e-6)], minlength=len(ids)) >= k
            if side > 2 * EARTH_RADIUS_M:
                enough[:] = True
            again.append(rows[~enough[rows]])
            own, other, metres = own[enough[own]], other[enough[own]], metres[enough[own]]
            order = np.lexsort((ids[other], metres, own))
            own, other, metres = own[order], other[order], metres[order]
            rank = np.arange(len(own)) - np.searchsorted(own, own) + 1
            first = rank <= k
            yield own[first], rank[first], other[first], metres[first]
        asking, side = np.concatenate(again), side * 2


def nearest_objects(fixes: DataFrame, k: int = 3, max_age: float = 300.0, slot_seconds: int = 60) -> DataFrame:
    """The ``k`` objects closest to each object at each of its usable instants.

    An object is where its latest usable instant put it, for ``max_age`` seconds at
    most (see :func:`sequences.usable_instants`). Objects without a provisioned id
    take no part. Returns ``id, ts, rank, other_id, metres``, equally near objects by
    ascending id, and fewer than ``k`` rows where fewer objects have a position.
    ``slot_seconds`` changes the work, not the result: one task holds at a time what
    was known during one slot.
    """
    slot = slot_seconds * 1_000_000
    touched = F.sequence(F.floor(F.col("since") / slot), F.floor((F.col("until") - 1) / slot))
    placed = _known_positions(fixes, max_age).withColumn("slot", F.explode(touched))

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids, since, until, lon, lat = (group[c].to_numpy() for c in ("id", "since", "until", "lon", "lat"))
        asking = np.flatnonzero(since // slot == key[0])
        found = [
            pd.DataFrame({"id": ids[own], "since": since[own], "rank": rank, "other_id": ids[other], "metres": metres})
            for own, rank, other, metres in find_closest(ids, since, until, lon, lat, asking, k)
        ]
        return pd.concat(found) if found else pd.DataFrame(columns=["id", "since", "rank", "other_id", "metres"])

    return (
        placed.groupBy("slot")
        .applyInPandas(search, "id long, since long, rank int, other_id long, metres double")
        .select("id", F.timestamp_micros("since").alias("ts"), "rank", "other_id", "metres")
    )
