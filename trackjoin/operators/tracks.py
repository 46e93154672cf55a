"""Trajectory-with-trajectory joins, ordering and partition controls.

Two sources report the same fleet; these operators pair their fixes by object
and instant (exactly, or within a clock tolerance), find the fixes one source
lacks, and measure how far the paired positions disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackjoin.functions.geometry import EARTH_RADIUS_M, haversine_m, is_valid_position


def join_fixes(a: DataFrame, b: DataFrame, broadcast: bool = False) -> DataFrame:
    """Pair A and B fixes with equal non-null id and ts (m x n for repeats).

    Returns ``id, ts`` of A, ``right_id`` of B and B's ``lon, lat``; A's own
    position is not returned. Null keys never match. With ``broadcast`` the B
    side is sent whole to every task: use it only when B is known to be small.
    Otherwise both sides shuffle on (id, ts), which spreads a busy id over
    its many instants.
    """
    left = a.select(F.col("id").alias("__aid"), F.col("ts").alias("__ats"))
    right = b.select("id", "ts", "lon", "lat")
    if broadcast:
        right = F.broadcast(right)
    return left.join(
        right, (F.col("__aid") == right["id"]) & (F.col("__ats") == right["ts"]), "inner"
    ).select(
        F.col("__aid").alias("id"),
        F.col("__ats").alias("ts"),
        right["id"].alias("right_id"),
        right["lon"].alias("lon"),
        right["lat"].alias("lat"),
    )


# Bytes per fix row once broadcast: four 8-byte values plus row overhead.
FIX_ROW_BYTES = 48
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def join_fixes_checked(a: DataFrame, b: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """:func:`join_fixes`, broadcasting B only when it is proven small.

    B's rows with a usable key are counted first (one job); B is broadcast
    when that count times the per-row size fits ``broadcast_bytes``, and both
    sides shuffle on (id, ts) otherwise.
    """
    keyed = b.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    small = keyed.count() * FIX_ROW_BYTES <= broadcast_bytes
    return join_fixes(a, keyed, broadcast=small)


def join_fixes_with_positions(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs on (id, ts) keeping both positions: id, ts, a_lon, a_lat, b_lon, b_lat."""
    left = a.select(
        F.col("id").alias("__aid"), F.col("ts").alias("__ats"),
        F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"),
    )
    right = b.select(
        F.col("id").alias("__bid"), F.col("ts").alias("__bts"),
        F.col("lon").alias("b_lon"), F.col("lat").alias("b_lat"),
    )
    return left.join(
        right, (F.col("__aid") == F.col("__bid")) & (F.col("__ats") == F.col("__bts"))
    ).select(
        F.col("__aid").alias("id"), F.col("__ats").alias("ts"),
        "a_lon", "a_lat", "b_lon", "b_lat",
    )


def match_offsets(a: DataFrame, b: DataFrame) -> DataFrame:
    """Great-circle distance in metres between the two positions of each pair."""
    pairs = join_fixes_with_positions(a, b)
    return pairs.withColumn(
        "metres",
        haversine_m(F.col("a_lon"), F.col("a_lat"), F.col("b_lon"), F.col("b_lat")),
    )


def unmatched(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no row of ``b`` of equal id and ts; null keys never match."""
    keys = b.select(F.col("id").alias("__bid"), F.col("ts").alias("__bts"))
    return a.join(
        keys, (a["id"] == F.col("__bid")) & (a["ts"] == F.col("__bts")), "left_anti"
    )


def match_rate(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per id of A: rows, rows with a same-instant B fix, and their ratio."""
    keys = (
        b.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
        .select(F.col("id").alias("__bid"), F.col("ts").alias("__bts"))
        .distinct()
        .withColumn("__hit", F.lit(1))
    )
    flagged = a.where(F.col("id").isNotNull()).join(
        keys, (F.col("id") == F.col("__bid")) & (F.col("ts") == F.col("__bts")), "left"
    )
    return (
        flagged.groupBy("id")
        .agg(F.count("*").alias("a_rows"), F.count("__hit").alias("matched_rows"))
        .withColumn("rate", F.col("matched_rows") / F.col("a_rows"))
    )


def match_within_tolerance(a: DataFrame, b: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Pair A and B fixes of one id whose times differ by at most the tolerance.

    Time is cut into buckets one tolerance wide; a pair within tolerance lies
    in the same or adjacent buckets, so each B row (the smaller side) is copied to
    three bucket keys and the join is an equi-join on (id, bucket) plus the exact bound.
    Every pair is found exactly once, and a busy id is spread over its buckets.
    """
    width = max(int(round(tolerance_seconds * 1_000_000)), 1)
    tol = F.lit(int(round(tolerance_seconds * 1_000_000)))
    left = (
        a.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
        .select(F.col("id").alias("__aid"), F.col("ts").alias("__ats"))
        .withColumn("__au", F.unix_micros("__ats"))
        .withColumn("__k", F.floor(F.col("__au") / width))
    )
    right = (
        b.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
        .select(F.col("id").alias("__bid"), F.col("ts").alias("right_ts"), "lon", "lat")
        .withColumn("__bu", F.unix_micros("right_ts"))
        .withColumn("__bk", F.explode(F.array(*[F.floor(F.col("__bu") / width) + d for d in (-1, 0, 1)])))
    )
    return left.join(
        right,
        (F.col("__aid") == F.col("__bid"))
        & (F.col("__k") == F.col("__bk"))
        & (F.abs(F.col("__bu") - F.col("__au")) <= tol),
    ).select(
        F.col("__aid").alias("id"), F.col("__ats").alias("ts"), "right_ts", "lon", "lat"
    )


def _cells(v: Column, reach: float) -> Column:
    """Grid cells, four reaches wide, that lie within ``reach`` of a value."""
    return F.sequence(F.floor((v - reach) / (4 * reach)), F.floor((v + reach) / (4 * reach)))


def identify_unlabelled(
    a: DataFrame, b: DataFrame, max_seconds: float = 1.0, max_metres: float = 50.0
) -> DataFrame:
    """Objects of ``a`` at the place and time of each row of ``b`` without an id.

    One row per (such row, candidate) with the least distance in ``metres``; a row
    without candidates stays, with nulls. Rows meet on a grid over time and the
    three axes of the globe, where nearness needs no care at poles or the date
    line. The side without ids, the smaller, is copied to the cells around it.
    """
    unlabelled = b.where(F.col("id").isNull()).select("ts", "lon", "lat")
    micros, reach_s, reach_m = F.unix_micros("ts") / 1e6, max(max_seconds, 1e-3), max(max_metres, 1.0) * 1.001
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    axes = [(micros, reach_s)] + [(v * EARTH_RADIUS_M, reach_m) for v in axes]
    names = ["__t", "__x", "__y", "__z"]
    placed = F.col("ts").isNotNull() & is_valid_position()

    known = a.where(F.col("id").isNotNull() & placed).select("id", "ts", "lon", "lat").distinct().select(
        F.col("id").alias("candidate_id"),
        F.col("ts").alias("a_ts"),
        F.col("lon").alias("a_lon"),
        F.col("lat").alias("a_lat"),
        *[F.floor(v / (4 * reach)).alias(n) for n, (v, reach) in zip(names, axes)],
    )
    sought = unlabelled.where(placed).distinct().select(
        "*", *[_cells(v, reach).alias(n) for n, (v, reach) in zip(names, axes)]
    )
    for n in names:
        sought = sought.withColumn(n, F.explode(n))
    metres = haversine_m(F.col("a_lon"), F.col("a_lat"), F.col("lon"), F.col("lat"))
    apart = F.abs(F.unix_micros("a_ts") - F.unix_micros("ts"))
    found = (
        sought.join(known, names)
        .where(apart <= round(max_seconds * 1e6))
        .withColumn("metres", metres)
        .where(F.col("metres") <= max_metres)
        .groupBy("ts", "lon", "lat", "candidate_id")
        .agg(F.min("metres").alias("metres"))
    )
    return unlabelled.join(found, ["ts", "lon", "lat"], "left")


def order(df: DataFrame, by: Sequence[str] | str, limit: int | None = None) -> DataFrame:
    """Global ascending order, nulls first; with ``limit`` a top-k.

    A bare sort range-partitions the data; with a limit Spark keeps only the
    k smallest rows per task before merging them.
    """
    cols = [by] if isinstance(by, str) else list(by)
    out = df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return out.limit(limit) if limit is not None else out


def repartition(df: DataFrame, n: int | None) -> DataFrame:
    """Spread rows over exactly ``n`` partitions without a key; None leaves them.

    Raises ``ValueError`` for n < 1.
    """
    if n is None:
        return df
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"partition count must be a positive integer, got {n!r}")
    return df.repartition(n)


def partition_count(df: DataFrame) -> int:
    """Number of partitions the table has as planned now."""
    return df.rdd.getNumPartitions()


def rows_per_partition(df: DataFrame) -> DataFrame:
    """Rows held by each non-empty partition: ``partition, rows``."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count("*").alias("rows"))


