"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no ring, no
table. Going from n to n + 1 shards moves about one key in n + 1, and only into
the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``.

    The key's jumps form a rising sequence of shard numbers, each drawn from the
    key and the number before it; the last one below ``shards`` is the answer.
    A null key is a key like any other, so all null keys share one shard.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, got {shards}")

    def jump(state: Column) -> Column:
        at = state["next"]
        draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + F.lit(1)
        further = F.floor((at + F.lit(1)) * F.lit(float(2**31)) / draw)
        return F.when(
            at < shards, F.struct(at.alias("shard"), further.cast("long").alias("next"))
        ).otherwise(state)

    def some_jumps(state: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), state, lambda s, _: jump(s))

    # A key jumps at most once per shard and about ln(shards) times on average,
    # so all blocks of steps but the first are nearly always skipped.
    blocks = F.sequence(F.lit(1), F.lit(-(-shards // _STEPS)))
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    end = F.aggregate(
        blocks, start, lambda s, _: F.when(s["next"] < shards, some_jumps(s)).otherwise(s)
    )
    return end["shard"].cast("int")


def shard(rows: DataFrame, shards: int, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """``rows`` with their shard in column ``into``, which replaces one of that name."""
    return rows.withColumn(into, jump_shard(F.col(key), shards))


def number_within(
    rows: DataFrame, group: str, into: str = "slot", buckets: int = 1024
) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group is never gathered in one task: rows fall into hashed buckets, a
    bucket starts where the counts of the buckets before it end, and rows equal
    in every column are counted before they travel. Columns must be groupable.
    """
    columns = rows.columns
    counted = (
        rows.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    )
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counted.groupBy(group, "_bucket")
        .agg(F.sum("_copies").alias("_rows"))
        .select(
            F.col(group).alias("_group"),
            F.col("_bucket").alias("_of"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        )
    )
    inside = (
        Window.partitionBy(group, "_bucket")
        .orderBy(*columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.col("_start") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    return (
        counted.join(
            starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of"))
        )
        .withColumn("_first", first)
        .select(
            *columns,
            F.explode(F.sequence("_first", F.col("_first") + F.col("_copies") - 1)).alias(into),
        )
    )
