"""Zone-level analytics built on :func:`trackjoin.operators.spatial.locate`.

Every operator locates each fix once (a map-side lookup on the broadcast
path) and then aggregates; aggregates are mergeable so a zone or id holding a
large share of the fixes is reduced in parts before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.functions.geometry import is_finite, ring_bounds
from trackjoin.functions.text import strip_blanks
from trackjoin.functions.timeparse import hour_of
from trackjoin.operators.spatial import ZoneIndex, join_within, locate, zone_ids
from trackjoin.operators.temporal import count_in_intervals
from trackjoin.session import checkpoint_root


def zone_membership(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Every row of fixes, unchanged, with ``zones``: how many zones contain it."""
    return locate(fixes, index, out="__z").select(
        *fixes.columns, F.size("__z").cast("int").alias("zones")
    )


def outside_zones(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Rows with a finite position that no zone contains."""
    usable = fixes.where(is_finite("lon") & is_finite("lat"))
    return locate(usable, index, out="__z").where(F.size("__z") == 0).select(*fixes.columns)


def overlapping(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Rows inside two or more zones, with their ascending zone ids."""
    return (
        locate(fixes, index, out="__z")
        .where(F.size("__z") >= 2)
        .select(*fixes.columns, zone_ids("__z").alias("zone_ids"))
    )


def label_neighborhood(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """One row per (fix, containing zone) with the zone's trimmed ``name``.

    ``index`` must keep the ``metadata`` column.
    """
    joined = join_within(fixes.select("id", "ts", "lon", "lat"), index)
    return joined.select(
        "id", "ts", "zone_id",
        strip_blanks(F.element_at(F.col("metadata"), F.lit("name"))).alias("neighborhood"),
    )


def zone_fix_counts(fixes: DataFrame, zones: DataFrame, index: ZoneIndex) -> DataFrame:
    """Per zone (all of them): fixes inside and distinct non-null ids among them."""
    inside = join_within(fixes.select("id", "lon", "lat"), index)
    counts = inside.groupBy("zone_id").agg(
        F.count("*").alias("fixes"), F.count_distinct("id").alias("vehicles")
    )
    return zones.select("zone_id").join(counts, "zone_id", "left").select(
        "zone_id",
        F.coalesce("fixes", F.lit(0)).alias("fixes"),
        F.coalesce("vehicles", F.lit(0)).alias("vehicles"),
    )


def hourly_zone_counts(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Per (zone, UTC hour): fixes inside and distinct non-null ids."""
    timed = fixes.where(F.col("ts").isNotNull()).select("id", "ts", "lon", "lat")
    inside = join_within(timed, index)
    return inside.groupBy("zone_id", hour_of("ts").alias("hour")).agg(
        F.count("*").alias("fixes"), F.count_distinct("id").alias("vehicles")
    )


def zone_visits_per_vehicle(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Per (id, zone): fixes inside, first and last time there."""
    keyed = fixes.where(F.col("id").isNotNull()).select("id", "ts", "lon", "lat")
    inside = join_within(keyed, index)
    return inside.groupBy("id", "zone_id").agg(
        F.count("*").alias("fixes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def zone_distinct_vehicles_approx(fixes: DataFrame, index: ZoneIndex, rsd: float = 0.01) -> DataFrame:
    """Per zone: HyperLogLog++ estimate of distinct non-null ids inside."""
    inside = join_within(fixes.select("id", "lon", "lat"), index)
    return inside.groupBy("zone_id").agg(
        F.approx_count_distinct("id", rsd).alias("vehicles_est")
    ).select("zone_id", F.col("vehicles_est").cast("bigint").alias("vehicles_est"))


def zone_layer_summary(zones: DataFrame) -> DataFrame:
    """Per zone: ring and vertex counts, box, trimmed name and closedness."""
    b = ring_bounds("rings")
    closed = F.forall(
        "rings",
        lambda r: (F.size(r) >= 4)
        & (F.get(r, F.size(r) - 1)["x"] == F.get(r, 0)["x"])
        & (F.get(r, F.size(r) - 1)["y"] == F.get(r, 0)["y"]),
    )
    return zones.select(
        "zone_id",
        "layer",
        F.size("rings").cast("int").alias("rings"),
        F.size(F.flatten("rings")).cast("int").alias("vertices"),
        b["xmin"].alias("xmin"),
        b["ymin"].alias("ymin"),
        b["xmax"].alias("xmax"),
        b["ymax"].alias("ymax"),
        strip_blanks(F.element_at("metadata", F.lit("name"))).alias("name"),
        F.coalesce(closed, F.lit(False)).alias("closed"),
    )


def interval_fix_counts(fixes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per usable interval (all of them): fixes inside and distinct non-null ids.

    ``intervals`` holds parsed bounds and ``usable`` (see ``typed_intervals``).
    """
    usable = intervals.where("usable")
    counts = count_in_intervals(fixes, usable, "id").groupBy("interval_id").agg(
        F.sum("rows").alias("fixes"), F.count("id").alias("vehicles")
    )
    return usable.select("interval_id").join(counts, "interval_id", "left").select(
        "interval_id",
        F.coalesce("fixes", F.lit(0)).alias("fixes"),
        F.coalesce("vehicles", F.lit(0)).alias("vehicles"),
    )


def busiest_zones_per_interval(
    fixes: DataFrame, intervals: DataFrame, index: ZoneIndex, top: int = 3
) -> DataFrame:
    """Per usable interval, the ``top`` zones by fixes inside during it.

    Ties go to the smaller zone id. Fixes are located first, and only located
    ones are counted.
    """
    located = locate(fixes.where(F.col("ts").isNotNull()).select("ts", "lon", "lat"), index, out="__z").select(
        "ts", F.explode(zone_ids("__z")).alias("zone_id")
    )
    # Read by hour counts and by edge hours; locating every fix twice costs more.
    checkpoint_root(fixes.sparkSession)
    counts = count_in_intervals(located.checkpoint(), intervals.where("usable"), "zone_id").withColumnRenamed(
        "rows", "fixes"
    )
    w = Window.partitionBy("interval_id").orderBy(F.col("fixes").desc(), F.col("zone_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("interval_id", F.col("rank").cast("int").alias("rank"), "zone_id", "fixes")
    )
