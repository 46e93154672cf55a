"""Routes that several objects travelled, as zones entered one after another.

Frequent routes grow step by step: every part of a frequent route is frequent, so
only occurrences of frequent routes are carried on, each joined with the one step
that follows it. Steps are numbered per object, so that join has a fine key and no
track is ever held as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackjoin.functions.timeparse import seconds_between
from trackjoin.operators.sequences import neighbours, row_index
from trackjoin.operators.spatial import ZoneIndex
from trackjoin.operators.visits import zone_sets
from trackjoin.session import checkpoint_root


def entry_steps(fixes: DataFrame, index: ZoneIndex, max_gap: float) -> DataFrame:
    """``id, step, zone_id, follows``: zones that each object enters, by numbered steps.

    A step is an instant with an entry. ``follows`` is false where a new trip
    starts, after a silence of over ``max_gap`` seconds; all zones are then entered.
    Id 0 stands for trackers without an object and is left out.
    """
    checkpoint_root(fixes.sparkSession)
    sets = neighbours(zone_sets(fixes.where("id <> 0"), index).checkpoint(), ["id"], "ts", "__b", ["zset"])
    before = F.col("__prev")
    follows = F.coalesce(seconds_between(before["o"], F.col("ts")) <= F.lit(float(max_gap)), F.lit(False))
    entered = F.when(follows, F.array_except("zset", before["zset"])).otherwise(F.col("zset"))
    # A trip that starts outside all zones still parts the steps around it.
    steps = sets.select("id", "ts", "__b", follows.alias("follows"), entered.alias("entered"))
    steps = steps.where((F.size("entered") > 0) | ~F.col("follows")).checkpoint()
    numbered = row_index(steps, ["id"], "ts", "__b")
    return numbered.select("id", F.col("__idx").alias("step"), F.explode("entered").alias("zone_id"), "follows")


def frequent_routes(steps: DataFrame, min_vehicles: int = 2) -> DataFrame:
    """``route`` and ``vehicles``: routes of two or more zones that at least
    ``min_vehicles`` objects followed, one step after another, no zone twice."""
    checkpoint_root(steps.sparkSession)
    steps = steps.checkpoint()
    later = steps.where("follows").select("id", (F.col("step") - 1).alias("step"), F.col("zone_id").alias("next"))
    held = steps.select("id", "step", F.array("zone_id").alias("route"))
    out = None
    while True:
        grown = held.join(later, ["id", "step"]).where(~F.array_contains("route", F.col("next")))
        grown = grown.select("id", (F.col("step") + 1).alias("step"), F.concat("route", F.array("next")).alias("route")).checkpoint()
        # Objects are counted once per route before routes meet.
        counts = grown.select("route", "id").distinct().groupBy("route").agg(F.count(F.lit(1)).alias("vehicles"))
        counts = counts.where(F.col("vehicles") >= min_vehicles).checkpoint()
        out = counts if out is None else out.union(counts)
        if counts.isEmpty():
            return out
        held = grown.join(counts.select("route"), "route", "left_semi")
