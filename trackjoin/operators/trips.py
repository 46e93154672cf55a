"""Trips and stops: how an object's track divides into movement and rest.

A trip ends where the object falls silent; a stop is a stretch of positions
close to its first one. Both read usable instants (see
:func:`trackjoin.operators.sequences.usable_instants`).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.functions.geometry import EARTH_RADIUS_M, haversine_m
from trackjoin.functions.timeparse import seconds_between
from trackjoin.operators.sequences import neighbours, usable_instants
from trackjoin.operators.spatial import ZoneIndex, locate, zone_ids
from trackjoin.session import checkpoint_root


def track_runs(instants: DataFrame, joined) -> DataFrame:
    """Instants with ``metres`` from the one before and ``run``, the first instant of their run.

    ``joined`` tells from the previous row, the metres and the seconds whether an
    instant goes on with the run. Run starts are carried forward inside each time
    bucket and from bucket to bucket by one row each, so a busy object is never
    ordered as a whole. The result is stored: until then all rows of a bucket lie
    together, and later reads need not gather them again.
    """
    in_bucket = Window.partitionBy("id", "__b").orderBy("ts")
    p, ts = F.col("__prev"), F.col("ts")

    def metres(before: Column) -> Column:
        return haversine_m(before["lon"], before["lat"], F.col("lon"), F.col("lat"))

    def goes_on(before: Column) -> Column:
        return F.coalesce(joined(metres(before), seconds_between(before["o"], ts)), F.lit(False))

    inside = instants.withColumn("__prev", F.lag(F.struct(ts.alias("o"), "lon", "lat")).over(in_bucket)).select(
        "id", "__b", "ts", "lon", "lat", p.isNull().alias("leads"),
        F.max(F.when(p.isNotNull() & ~goes_on(p), ts)).over(in_bucket).alias("opened"),
    )
    steps = neighbours(inside, ["id"], "ts", "__b", ["lon", "lat", "opened"])
    # The run that a bucket starts in was opened by its first row, or last inside an earlier bucket.
    so_far = F.max(F.when(goes_on(p), p["opened"]).otherwise(ts)).over(Window.partitionBy("id").orderBy("__b"))
    entered = steps.where("leads").select("id", "__b", so_far.alias("entered"))
    checkpoint_root(instants.sparkSession)
    return (
        steps.join(entered, ["id", "__b"], "left")
        .select(
            "id", F.coalesce("opened", "entered").alias("run"), "ts", "lon", "lat",
            F.when(goes_on(p), metres(p)).otherwise(0.0).alias("metres"),
        )
        .checkpoint()
    )


def trips(fixes: DataFrame, index: ZoneIndex, max_gap: float = 300.0) -> DataFrame:
    """Each object's runs of usable instants at most ``max_gap`` seconds apart.

    Returns ``id, start_ts, end_ts, instants, metres`` (along the positions) and
    the ascending ids of the zones around the first and the last position.
    """
    runs = track_runs(usable_instants(fixes), lambda metres, seconds: seconds <= max_gap)
    position = F.struct("lon", "lat")
    whole = runs.groupBy("id", F.col("run").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("instants"),
        F.sum("metres").alias("metres"),
        F.min_by(position, "ts").alias("__from"),
        F.max_by(position, "ts").alias("__to"),
    )
    ends = locate(whole, index, F.col("__from.lon"), F.col("__from.lat"), out="__from_zones")
    ends = locate(ends, index, F.col("__to.lon"), F.col("__to.lat"), out="__to_zones")
    return ends.select(
        "id", "start_ts", "end_ts", "instants", "metres",
        zone_ids("__from_zones").alias("from_zones"), zone_ids("__to_zones").alias("to_zones"),
    )


def _metres(lon: np.ndarray, lat: np.ndarray, at: np.ndarray | int, to: np.ndarray | slice) -> np.ndarray:
    """Great-circle distances between radian positions."""
    a = np.sin((lat[to] - lat[at]) / 2) ** 2 + np.cos(lat[at]) * np.cos(lat[to]) * np.sin((lon[to] - lon[at]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


def find_stops(
    micros: np.ndarray, lon: np.ndarray, lat: np.ndarray, max_metres: float, min_seconds: float
) -> Iterator[tuple[int, int]]:
    """First and last index of each stop among instants in time order."""
    x, y = np.radians(lon), np.radians(lat)
    # A stop must still be near its start when min_seconds have passed.
    later = np.searchsorted(micros, micros + round(min_seconds * 1e6))
    starts = np.flatnonzero(later < len(micros))
    starts = starts[_metres(x, y, starts, later[starts]) <= max_metres]
    free = 0
    for i in starts.tolist():
        if i < free:
            continue
        end, step = i + 1, 64
        while end < len(micros):
            away = np.flatnonzero(_metres(x, y, i, slice(end, end + step)) > max_metres)
            if len(away):
                end += int(away[0])
                break
            end, step = min(end + step, len(micros)), step * 2
        if end > later[i]:
            yield i, end - 1
            free = end


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each group, from frames of rows sorted by ``keys``.

    A group may go on from one frame to the next.
    """
    parts: list[dict[str, np.ndarray]] = []
    current = None
    for frame in frames:
        columns = {c: frame[c].to_numpy() for c in frame}
        key = np.column_stack([columns[k] for k in keys])
        cuts = (np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(key)]):
            if start == end:
                continue
            if parts and (key[start] != current).any():
                yield {c: np.concatenate([p[c] for p in parts]) for c in columns}
                parts = []
            current = key[start]
            parts.append({c: v[start:end] for c, v in columns.items()})
    if parts:
        yield {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}


def _calm_parts(rows: DataFrame, max_metres: float, min_seconds: float) -> DataFrame:
    """``rows`` that a stop can cover, with ``part``, the stretch between others.

    A stop covers at least one whole time slot of half ``min_seconds``, where all
    positions must lie close together. A slot in which the object moved, between
    two others in which it did, thus holds no part of a stop. Nor does a stretch
    of less than ``min_seconds``.
    """
    slot = F.floor(F.col("at") / max(round(min_seconds * 5e5), 1))
    metre = 180 / (EARTH_RADIUS_M * np.pi)
    widest = (2 * max_metres + 1) * metre
    shrink = F.cos(F.radians(F.greatest(F.abs(F.min("lat")), F.abs(F.max("lat")))))
    moved = (F.max("lat") - F.min("lat") > widest) | ((F.max("lon") - F.min("lon")) * shrink > widest)
    slots = rows.groupBy("id", "run", slot.alias("slot")).agg(
        moved.alias("moved"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    track = Window.partitionBy("id", "run").orderBy("slot")
    beside = [
        (near("slot").over(track) == F.col("slot") + step) & near("moved").over(track) for near, step in ((F.lag, -1), (F.lead, 1))
    ]
    driving = F.coalesce(F.col("moved") & beside[0] & beside[1], F.lit(False))
    slots = slots.withColumn("driving", driving).withColumn("part", F.sum(F.col("driving").cast("int")).over(track))
    stretch = Window.partitionBy("id", "run", "part")
    took = F.max("last").over(stretch) - F.min("first").over(stretch)
    calm = slots.where("not driving").withColumn("took", took).where(F.col("took") >= round(min_seconds * 1e6))
    return rows.withColumn("slot", slot).join(calm.select("id", "run", "slot", "part"), ["id", "run", "slot"]).drop("slot")


def stops(fixes: DataFrame, max_metres: float = 100.0, min_seconds: float = 300.0) -> DataFrame:
    """Stretches of at least ``min_seconds`` within ``max_metres`` of their first position.

    The search takes each object's usable instants in time order and goes on
    behind each stop it finds. It runs separately between jumps of over twice
    ``max_metres``, which no stop can span, and between drives. Rests come sorted, many
    in a task, which holds one of them at a time. Returns ``id, start_ts, end_ts, instants``
    and the mean position.
    """
    apart = 2 * max_metres + 1
    runs = track_runs(usable_instants(fixes), lambda metres, seconds: metres <= apart)
    rows = runs.select("id", F.unix_micros("run").alias("run"), F.unix_micros("ts").alias("at"), "lon", "lat")
    rows, keys = _calm_parts(rows, max_metres, min_seconds), ["id", "run", "part"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (
            (rest["id"][0], rest["at"][i], rest["at"][j], j - i + 1, rest["lon"][i : j + 1].mean(), rest["lat"][i : j + 1].mean())
            for rest in whole_groups(frames, keys)
            for i, j in find_stops(rest["at"], rest["lon"], rest["lat"], max_metres, min_seconds)
        )
        while some := list(islice(found, 10_000)):
            yield pd.DataFrame(some, columns=["id", "start", "end", "instants", "lon", "lat"])

    return (
        rows.select(*keys, "at", "lon", "lat")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "at")
        .mapInPandas(search, "id long, start long, end long, instants long, lon double, lat double")
        .select(
            "id", F.timestamp_micros("start").alias("start_ts"), F.timestamp_micros("end").alias("end_ts"),
            "instants", "lon", "lat",
        )
    )
