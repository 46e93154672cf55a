"""Zone visits as sequences: entries, dwells and zone-to-zone transitions.

An object's *instants* are its distinct times; its *zone set* at an instant is
the union of zones containing any of its fixes then. Comparing each set with
the previous and next instant's (see :func:`sequences.neighbours`) yields
entries, exits and transitions without a window over a whole object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.operators.sequences import DEFAULT_BUCKET_SECONDS, neighbours, sequence_context, time_bucket
from trackjoin.operators.spatial import ZoneIndex, locate, zone_ids
from trackjoin.session import checkpoint_root



def _empty() -> Column:
    return F.array().cast("array<bigint>")


def zone_sets(fixes: DataFrame, index: ZoneIndex, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per instant (id, ts): ``zset``, ascending ids of zones containing
    any fix of the object at that instant (possibly empty), and the time bucket
    ``__b``. Equal sets merge before rows move, so a busy id stays small."""
    keyed = fixes.where(F.col("id").isNotNull() & F.col("ts").isNotNull()).select(
        "id", "ts", "lon", "lat"
    )
    located = locate(keyed, index, out="__z").select("id", "ts", zone_ids("__z").alias("__ids"))
    return (
        located.groupBy("id", time_bucket("ts", seconds).alias("__b"), "ts")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("__ids")))).alias("zset"))
    )


def _materialised_sets(fixes: DataFrame, index: ZoneIndex, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Zone sets written to the checkpoint folder: the neighbour lookup reads
    them twice (window and bucket summary), and locating every fix twice
    costs more than writing one row per instant."""
    checkpoint_root(fixes.sparkSession)
    return zone_sets(fixes, index, seconds).checkpoint()


def zone_entries(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Per object, each (zone, instant) where the zone joins its zone set.

    At an object's first instant every zone in the set is entered.
    """
    return entries_of(_materialised_sets(fixes, index))


def entries_of(sets: DataFrame) -> DataFrame:
    """:func:`zone_entries` from stored :func:`zone_sets`."""
    sets = neighbours(sets, ["id"], "ts", "__b", ["zset"], prev=True)
    before = F.coalesce(F.col("__prev")["zset"], _empty())
    return sets.select(
        "id", F.explode(F.array_except("zset", before)).alias("zone_id"), F.col("ts").alias("entry_ts")
    )


def zone_transitions(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Counts of (left zone, entered zone) over consecutive instants of objects."""
    sets = neighbours(_materialised_sets(fixes, index), ["id"], "ts", "__b", ["zset"], prev=True)
    prev = F.col("__prev")["zset"]
    steps = sets.where(F.col("__prev").isNotNull()).select(
        F.array_except(prev, "zset").alias("left"), F.array_except("zset", prev).alias("entered")
    ).where((F.size("left") > 0) & (F.size("entered") > 0))
    return (
        steps.select(F.explode("left").alias("from_zone"), "entered")
        .select("from_zone", F.explode("entered").alias("to_zone"))
        .groupBy("from_zone", "to_zone")
        .agg(F.count("*").alias("transitions"))
    )


def zone_dwells(fixes: DataFrame, index: ZoneIndex, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive instants of one object inside one zone.

    Each run starts with an entry and ends with an exit (the zone is missing
    from the next instant's set, or the object has no next instant). Per
    (object, zone) entries and exits alternate, so each entry's exit is the
    next event in order, found with the same bucketed neighbour lookup.
    """
    return dwells_of(_materialised_sets(fixes, index, seconds))


def dwells_of(sets: DataFrame) -> DataFrame:
    """:func:`zone_dwells` from stored :func:`zone_sets`."""
    nb = sequence_context(sets, ["id"], "ts", "__b", ["zset"], prev=True, nxt=True, index=True)
    # Entries, exits and their pairing all read this table; materialise it
    # once in the checkpoint folder instead of locating every fix again.
    checkpoint_root(sets.sparkSession)
    nb = nb.select("id", "ts", "__b", "__idx", "zset", "__prev", "__next").checkpoint()
    before = F.coalesce(F.col("__prev")["zset"], _empty())
    after = F.coalesce(F.col("__next")["zset"], _empty())
    entries = nb.select(
        "id", "ts", "__b", "__idx", F.explode(F.array_except("zset", before)).alias("zone_id"),
        F.lit(0).alias("kind"),
    )
    exits = nb.select(
        "id", "ts", "__b", "__idx", F.explode(F.array_except("zset", after)).alias("zone_id"),
        F.lit(1).alias("kind"),
    )
    events = entries.unionByName(exits).withColumn("__o", F.col("__idx") * 2 + F.col("kind"))
    paired = neighbours(
        events.drop("__prev", "__next"), ["id", "zone_id"], "__o", "__b", ["ts", "__idx"], prev=False, nxt=True
    )
    end = F.col("__next")
    return paired.where(F.col("kind") == 0).select(
        "id",
        "zone_id",
        F.col("ts").alias("start_ts"),
        end["ts"].alias("end_ts"),
        (end["__idx"] - F.col("__idx") + 1).alias("instants"),
    )


def zone_gaps(fixes: DataFrame, index: ZoneIndex, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """From each leaving of a zone to the object's next entry into any zone.

    One row per zone entered then. The next entry is looked up within the
    object's time bucket first, and across buckets from one summary row each, so
    a busy object is never ordered as a whole.
    """
    sets = _materialised_sets(fixes, index, seconds)
    steps = sequence_context(sets, ["id"], "ts", "__b", ["zset"], prev=True, nxt=True)
    moves = steps.select(
        "id",
        "__b",
        "ts",
        F.array_except("zset", F.coalesce(F.col("__prev")["zset"], _empty())).alias("entered"),
        F.array_except("zset", F.coalesce(F.col("__next")["zset"], _empty())).alias("left"),
    ).where((F.size("entered") > 0) | (F.size("left") > 0))
    entry = F.when(F.size("entered") > 0, F.struct("ts", "entered"))
    # From the latest back, so the last entry seen is the next one.
    in_bucket = Window.partitionBy("id", "__b").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy("id").orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    later = (
        moves.groupBy("id", "__b")
        .agg(F.min(entry).alias("first"))
        .select("id", "__b", F.last("first", ignorenulls=True).over(buckets).alias("later"))
    )
    return (
        moves.withColumn("soon", F.last(entry, ignorenulls=True).over(in_bucket))
        .join(later, ["id", "__b"])
        .withColumn("next", F.coalesce("soon", "later"))
        .where(F.col("next").isNotNull())
        .select("id", F.explode("left").alias("from_zone"), F.col("ts").alias("left_ts"), "next")
        .select("id", "from_zone", F.explode("next.entered").alias("to_zone"), "left_ts", F.col("next.ts").alias("entered_ts"))
        .withColumn("seconds", (F.unix_micros("entered_ts") - F.unix_micros("left_ts")) / 1e6)
    )
