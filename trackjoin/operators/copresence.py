"""Objects meeting in zones: co-presence pairs and convoy groups.

Two objects *meet* in zone z at instant t when each has a fix at t inside z.
Pairs come from an equi-join of (zone, instant, id) on (zone, instant), after
de-duplication, so each meeting is produced once per pair. Convoys are the
connected components of the graph linking objects that met often enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackjoin.operators.spatial import ZoneIndex, join_within

UNPROVISIONED_ID = 0


def presences(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Distinct (zone_id, ts, id) of provisioned objects inside zones.

    Left partitioned by all three columns, so the self-join on (zone, instant)
    that follows has shuffles of its own, which Spark can split where crowded.
    """
    keyed = fixes.where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & (F.col("id") != UNPROVISIONED_ID)
    ).select("id", "ts", "lon", "lat")
    inside = join_within(keyed, index).select("zone_id", "ts", "id")
    return inside.dropDuplicates(["zone_id", "ts", "id"])


def co_present(fixes: DataFrame, index: ZoneIndex) -> DataFrame:
    """Per (id_a < id_b, zone): number of distinct instants both were inside."""
    p = presences(fixes, index)
    a = p.select("zone_id", "ts", F.col("id").alias("id_a"))
    b = p.select(F.col("zone_id").alias("__z"), F.col("ts").alias("__t"), F.col("id").alias("id_b"))
    pairs = a.join(
        b, (F.col("zone_id") == F.col("__z")) & (F.col("ts") == F.col("__t")) & (F.col("id_a") < F.col("id_b"))
    )
    return pairs.groupBy("id_a", "id_b", "zone_id").agg(F.count("*").alias("instants"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``src, dst`` rows.

    Returns ``id, group_id`` for every vertex with at least one edge, where
    ``group_id`` is the smallest id in its component. Each round lowers every
    vertex's label to the smallest label among it and its neighbours, then
    jumps each label to its own label's label; the loop ends when no label
    changes. Each round is checkpointed so the plan stays short.
    """
    und = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct()
    und = und.checkpoint()
    labels = und.groupBy(F.col("src").alias("id")).agg(
        F.least(F.col("src"), F.min("dst")).alias("label")
    ).checkpoint()
    while True:
        nbr = und.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
        lowered = nbr.groupBy(F.col("src").alias("id")).agg(F.min("nl").alias("nl"))
        step = labels.join(lowered, "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = step.join(
            step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("id", F.least("label", F.coalesce("ll", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("id", F.col("label").alias("group_id"))


def convoy_groups(fixes: DataFrame, index: ZoneIndex, min_meetings: int = 3) -> DataFrame:
    """Objects linked (directly or through others) by >= ``min_meetings`` meetings.

    A link needs that many distinct (zone, instant) meetings in total. Output:
    ``id, group_id`` (smallest id in the group) and ``group_size``.
    """
    meetings = co_present(fixes, index).groupBy("id_a", "id_b").agg(F.sum("instants").alias("m"))
    links = meetings.where(F.col("m") >= min_meetings).select(
        F.col("id_a").alias("src"), F.col("id_b").alias("dst")
    )
    comp = connected_components(links)
    sizes = comp.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return comp.join(sizes, "group_id").select("id", "group_id", "group_size")
