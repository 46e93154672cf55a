"""How many objects were in a zone at the same moment.

Stays become steps up and down of a zone's count. The count at a step is the sum
of all steps before it; it is built from sums per time range, so that a zone that is
busy all year is counted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.functions.timeparse import seconds_between
from trackjoin.operators.sequences import sequence_context, time_bucket
from trackjoin.operators.spatial import ZoneIndex
from trackjoin.operators.visits import zone_sets
from trackjoin.session import checkpoint_root


def stay_ends(fixes: DataFrame, index: ZoneIndex, max_gap: float) -> DataFrame:
    """``zone_id, ts, came, left``: stays that begin and that end at each instant.

    A stay is a run of an object's instants, neighbours at most ``max_gap`` seconds
    apart, that are all in the zone. Id 0 stands for trackers without an object.
    """
    checkpoint_root(fixes.sparkSession)
    sets = zone_sets(fixes.where("id <> 0"), index).checkpoint()
    steps = sequence_context(sets, ["id"], "ts", "__b", ["zset"], prev=True, nxt=True)

    def missing_from(side: str):
        gap = F.abs(seconds_between(F.col(side)["o"], F.col("ts")))
        linked = F.when(gap <= F.lit(float(max_gap)), F.col(side)["zset"])
        return F.array_except("zset", F.coalesce(linked, F.array().cast("array<bigint>")))

    came = steps.select("ts", F.explode(missing_from("__prev")).alias("zone_id"), F.lit(1).alias("came"), F.lit(0).alias("left"))
    left = steps.select("ts", F.explode(missing_from("__next")).alias("zone_id"), F.lit(0).alias("came"), F.lit(1).alias("left"))
    return came.unionByName(left).groupBy("zone_id", "ts").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))


def peak_occupancy(ends: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """Per zone the most stays at one moment (``vehicles``) and the first such moment.

    ``ends`` comes from :func:`stay_ends`. A stay still counts at its last instant.
    """
    checkpoint_root(ends.sparkSession)
    ends = ends.withColumn("__b", time_bucket("ts", range_seconds)).checkpoint()
    before = Window.partitionBy("zone_id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    sums = ends.groupBy("zone_id", "__b").agg(F.sum(F.col("came") - F.col("left")).alias("__sum"))
    carried = sums.select("zone_id", "__b", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__carried"))
    inside = Window.partitionBy("zone_id", "__b").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = F.col("__carried") + F.sum(F.col("came") - F.col("left")).over(inside) + F.col("left")
    # Of equal counts the earliest wins, which is the greatest negated time.
    moment = F.struct(F.col("vehicles"), (-F.unix_micros("ts")).alias("ago"))
    return (
        ends.join(carried, ["zone_id", "__b"])
        .withColumn("vehicles", count)
        .groupBy("zone_id")
        .agg(F.max(moment).alias("__peak"))
        .select("zone_id", "__peak.vehicles", F.timestamp_micros(-F.col("__peak.ago")).alias("peak_ts"))
    )
