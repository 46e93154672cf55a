"""One track per object from two sources whose clocks may differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackjoin.functions.geometry import haversine_m
from trackjoin.operators.sequences import usable_instants
from trackjoin.session import checkpoint_root

#: Two positions at the same moment support an offset if they are closer than this.
AGREE_METRES = 100.0
#: Scores this close count as equal, so that the order of a sum decides nothing.
_SAME_SCORE = 0.001
_SECOND = 1_000_000


def clock_offsets(a: DataFrame, b: DataFrame, max_offset: int = 5) -> DataFrame:
    """``id, offset_seconds``: how far each object's clock in ``b`` runs ahead of ``a``.

    Both hold usable instants. Each whole offset up to ``max_offset`` either way scores
    100 points less the metres between the positions that it brings together. The best
    wins; among equals the one nearest to 0, then the lower. Objects of ``b`` that meet
    ``a`` nowhere have offset 0. Instants meet in time slots a few offsets long, so a
    busy object is spread over many tasks.
    """
    slot = max(4 * max_offset, 1) * _SECOND

    def slot_of(micros: Column) -> Column:
        return F.floor(micros / slot)

    at = F.unix_micros("ts")
    reach = max_offset * _SECOND
    left = a.select("id", at.alias("a_at"), slot_of(at).alias("slot"), F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"))
    right = b.select("id", at.alias("b_at"), "lon", "lat", F.explode(F.sequence(slot_of(at - reach), slot_of(at + reach))).alias("slot"))
    ahead = F.col("b_at") - F.col("a_at")
    points = AGREE_METRES - haversine_m(F.col("a_lon"), F.col("a_lat"), F.col("lon"), F.col("lat"))
    scores = (
        left.join(right, ["id", "slot"])
        .where((F.abs(ahead) <= reach) & (ahead % _SECOND == 0))
        .select("id", (ahead / _SECOND).cast("int").alias("offset"), points.alias("points"))
        .where("points > 0")
        .groupBy("id", "offset")
        .agg(F.sum("points").alias("score"))
    )
    # One short list per object: an entry for each offset with points.
    tried = F.collect_list(F.struct(F.abs("offset").alias("size"), "offset", "score"))
    ranked = scores.groupBy("id").agg(F.max("score").alias("best"), tried.alias("tried"))
    winner = F.array_min(F.filter("tried", lambda t: t["score"] >= F.col("best") - _SAME_SCORE))["offset"]
    found = ranked.select("id", F.when(F.col("best") > _SAME_SCORE, winner).alias("found"))
    return b.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("found", F.lit(0)).alias("offset_seconds"))


def fused_tracks(fixes: DataFrame, others: DataFrame, max_offset: int = 5) -> DataFrame:
    """All usable instants of both sources, once the clocks of ``others`` are set right.

    Returns ``id, ts, lon, lat``, ``source`` (a, b or both) and the object's
    ``offset_seconds``, null if ``others`` has no usable instant of it. Where both have a
    position, that of ``others`` counts.
    """
    checkpoint_root(fixes.sparkSession)
    a, b = (usable_instants(table).checkpoint() for table in (fixes, others))
    # Offsets go to each object's time buckets, so that a busy object stays spread.
    buckets = a.select("id", "__b").union(b.select("id", "__b")).distinct()
    offsets = buckets.join(clock_offsets(a, b, max_offset), "id", "left")
    corrected = F.timestamp_micros(F.unix_micros("ts") - F.col("offset_seconds") * _SECOND)
    place = F.struct("lon", "lat")
    first = a.join(offsets, ["id", "__b"]).select("id", "ts", "offset_seconds", place.alias("a"))
    second = b.join(offsets, ["id", "__b"]).select("id", corrected.alias("ts"), "offset_seconds", place.alias("b"))
    # An instant has at most one row of each source, so max only picks the one that is there.
    both = first.unionByName(second, allowMissingColumns=True).groupBy("id", "ts")
    both = both.agg(F.max("offset_seconds").alias("offset_seconds"), F.max("a").alias("a"), F.max("b").alias("b"))
    source = F.when(F.col("a").isNull(), "b").when(F.col("b").isNull(), "a").otherwise("both")
    return both.withColumn("at", F.coalesce("b", "a")).select("id", "ts", "at.lon", "at.lat", source.alias("source"), "offset_seconds")
