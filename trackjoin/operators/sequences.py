"""Per-object sequences: consecutive instants, gaps, jumps, distance, paths.

A window partitioned by object id alone would send every fix of a busy id to
one task; unprovisioned trackers share id 0 and can hold a large share of all
rows. So each object's timeline is cut into time buckets: windows run per
(id, bucket), and the first and last rows of each bucket learn their
neighbours in the adjacent buckets from a small per-bucket summary. The
result equals an unbucketed window, with no group larger than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.functions.geometry import haversine_m, is_valid_position
from trackjoin.functions.timeparse import day_of, seconds_between

DEFAULT_BUCKET_SECONDS = 600


def time_bucket(ts: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(int(seconds) * 1_000_000))


def sequence_context(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: str,
    cols: Sequence[str],
    prev: bool = True,
    nxt: bool = False,
    index: bool = False,
) -> DataFrame:
    """Add the previous row, next row and position of each row within ``keys``.

    ``__prev`` / ``__next`` are structs of ``order`` (as ``o``) and ``cols``,
    null at the ends; ``__idx`` is the 1-based position by ``order``.
    ``order`` must be unique within ``keys`` and ``bucket`` a non-decreasing
    function of it (a time bucket of the row's instant).

    One window over (keys, bucket) does the work inside each bucket; a summary
    of each bucket (first row, last row, row count), ordered per key, supplies
    what crosses bucket borders, and is joined back once on (keys, bucket).
    """
    keys = list(keys)
    part = [*keys, bucket]
    payload = F.struct(F.col(order).alias("o"), *[F.col(c) for c in cols])
    w = Window.partitionBy(*part).orderBy(order)
    out = df.withColumn("__row", payload)
    if prev:
        out = out.withColumn("__lag", F.lag("__row").over(w))
    if nxt:
        out = out.withColumn("__lead", F.lead("__row").over(w))
    if index:
        out = out.withColumn("__rn", F.row_number().over(w))
    summary = out.groupBy(*part).agg(
        F.min_by("__row", F.col(order)).alias("__first"),
        F.max_by("__row", F.col(order)).alias("__last"),
        F.count("*").alias("__n"),
    )
    ws = Window.partitionBy(*keys).orderBy(bucket)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(
        *part,
        *([F.lag("__last").over(ws).alias("__plast")] if prev else []),
        *([F.lead("__first").over(ws).alias("__nfirst")] if nxt else []),
        *([F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off")] if index else []),
    )
    out = out.join(edges, part, "left")
    if prev:
        out = out.withColumn(
            "__prev", F.when(F.col("__lag").isNull(), F.col("__plast")).otherwise(F.col("__lag"))
        ).drop("__lag", "__plast")
    if nxt:
        out = out.withColumn(
            "__next", F.when(F.col("__lead").isNull(), F.col("__nfirst")).otherwise(F.col("__lead"))
        ).drop("__lead", "__nfirst")
    if index:
        out = out.withColumn("__idx", F.col("__rn") + F.col("__off")).drop("__rn", "__off")
    return out.drop("__row")


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: str,
    cols: Sequence[str],
    prev: bool = True,
    nxt: bool = False,
) -> DataFrame:
    """Add ``__prev`` / ``__next`` (see :func:`sequence_context`)."""
    return sequence_context(df, keys, order, bucket, cols, prev=prev, nxt=nxt)


def row_index(df: DataFrame, keys: Sequence[str], order: str, bucket: str) -> DataFrame:
    """Add ``__idx``: the 1-based position of each row within ``keys`` by ``order``."""
    return sequence_context(df, keys, order, bucket, [], prev=False, index=True)


def usable_instants(fixes: DataFrame, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Instants (id, ts) whose valid-position rows hold exactly one position.

    Rows need non-null id and ts and a valid position (finite, on the globe,
    not (0, 0)). Returns ``id, ts, lon, lat, __b``. Rows move once, to the rest of
    their time bucket, where windows and joins by (id, ``__b``) find them in place.
    """
    dealt = fixes.repartition("id", time_bucket("ts", seconds))
    valid = dealt.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & is_valid_position())
    position = F.struct("lon", "lat")
    least, most = F.col("__least"), F.col("__most")
    return (
        valid.groupBy("id", time_bucket("ts", seconds).alias("__b"), "ts")
        .agg(F.min(position).alias("__least"), F.max(position).alias("__most"))
        # Equal minimum and maximum mean one distinct position. As they are structs, Spark
        # aggregates in order of time, without hash tables, and windows need no other sort.
        .where((least["lon"] == most["lon"]) & (least["lat"] == most["lat"]))
        .select("id", "ts", least["lon"].alias("lon"), least["lat"].alias("lat"), "__b")
    )


def consecutive_positions(fixes: DataFrame, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive usable instants of each object with the distance between them.

    Columns: id, from_ts, to_ts, from_lon, from_lat, lon, lat, metres, seconds.
    """
    inst = usable_instants(fixes, seconds)
    nb = neighbours(inst, ["id"], "ts", "__b", ["lon", "lat"], prev=True)
    p = F.col("__prev")
    return nb.where(p.isNotNull()).select(
        "id",
        p["o"].alias("from_ts"),
        F.col("ts").alias("to_ts"),
        p["lon"].alias("from_lon"),
        p["lat"].alias("from_lat"),
        "lon",
        "lat",
        haversine_m(p["lon"], p["lat"], F.col("lon"), F.col("lat")).alias("metres"),
        seconds_between(p["o"], F.col("ts")).alias("seconds"),
    )


def implausible_jumps(fixes: DataFrame, max_speed: float = 70.0) -> DataFrame:
    """Consecutive usable positions implying a speed above ``max_speed`` m/s."""
    steps = consecutive_positions(fixes)
    return steps.withColumn("speed", F.col("metres") / F.col("seconds")).where(
        F.col("speed") > F.lit(float(max_speed))
    ).select("id", "from_ts", "to_ts", "metres", "speed")


def daily_distance(fixes: DataFrame) -> DataFrame:
    """Metres travelled per object and UTC day along consecutive usable instants.

    Steps whose two instants fall on different days count for neither day.
    Each usable instant carries the step that ends at it, so counts and sums
    come from one aggregation over one pass.
    """
    inst = usable_instants(fixes)
    nb = sequence_context(inst, ["id"], "ts", "__b", ["lon", "lat"], prev=True)
    p = F.col("__prev")
    day = day_of("ts")
    step = F.when(
        p.isNotNull() & (day_of(p["o"]) == day),
        haversine_m(p["lon"], p["lat"], F.col("lon"), F.col("lat")),
    ).otherwise(F.lit(0.0))
    return nb.groupBy("id", day.alias("day")).agg(
        F.count("*").alias("instants"), F.sum(step).alias("metres")
    )


def distinct_instants(fixes: DataFrame, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct (id, ts) with both non-null, and their time bucket ``__b``."""
    keyed = fixes.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return keyed.select("id", "ts").distinct().withColumn("__b", time_bucket("ts", seconds))


def tracking_gaps(fixes: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Consecutive instants of one object more than ``threshold`` seconds apart."""
    inst = distinct_instants(fixes)
    nb = neighbours(inst, ["id"], "ts", "__b", [], prev=True)
    gap = seconds_between(F.col("__prev")["o"], F.col("ts"))
    return nb.where(F.col("__prev").isNotNull()).select(
        "id",
        F.col("__prev")["o"].alias("gap_start"),
        F.col("ts").alias("gap_end"),
        gap.alias("seconds"),
    ).where(F.col("seconds") > F.lit(float(threshold_seconds)))


def sampling_period(fixes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per object: number of gaps between consecutive instants and their
    approximate median (a mergeable sketch, so a busy id aggregates in parts)."""
    inst = distinct_instants(fixes)
    nb = neighbours(inst, ["id"], "ts", "__b", [], prev=True)
    gaps = nb.where(F.col("__prev").isNotNull()).select(
        "id", seconds_between(F.col("__prev")["o"], F.col("ts")).alias("gap")
    )
    return gaps.groupBy("id").agg(
        F.count("*").alias("gaps"),
        F.percentile_approx("gap", 0.5, accuracy).alias("median_gap"),
    )


def trajectory_paths(fixes: DataFrame, seconds: int = 3600) -> DataFrame:
    """Each object's daily path: distinct (ts, x, y) ordered by ts, x, y.

    Points are first gathered per hour bucket, then the sorted hour chunks are
    concatenated per day, so no single sort holds a busy id's whole day.
    """
    valid = fixes.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & is_valid_position())
    pts = (
        valid.select(
            "id",
            day_of("ts").alias("day"),
            time_bucket("ts", seconds).alias("__b"),
            F.struct(F.col("ts"), F.col("lon").alias("x"), F.col("lat").alias("y")).alias("p"),
        )
        .groupBy("id", "day", "__b")
        .agg(F.array_sort(F.collect_set("p")).alias("chunk"))
    )
    return (
        pts.groupBy("id", "day")
        .agg(F.array_sort(F.collect_list(F.struct("__b", "chunk"))).alias("chunks"))
        .select(
            "id",
            "day",
            F.flatten(F.transform("chunks", lambda c: c["chunk"])).alias("path"),
        )
        .select("id", "day", F.size("path").alias("points"), "path")
    )
