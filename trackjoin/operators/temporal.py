"""Time intervals: typed bounds, time filters and the interval range join.

Spark plans a join on ``start <= ts <= end`` as a nested loop. Here the time
axis is cut into buckets: each fix has one bucket, each interval is copied to
the buckets it spans that hold any fix, and the join is an equi-join on the bucket with the
range as a residual condition. The interval side is broadcast only when its
bucket rows, counted before planning, are few; otherwise both sides shuffle on
(bucket, salt), where the salt spreads each busy bucket of fixes over several
tasks and the interval rows are copied once per salt value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackjoin.functions.timeparse import parse_bound, parse_timestamp, ts_literal
from trackjoin.session import checkpoint_root

DEFAULT_BROADCAST_ROWS = 2_000_000


def typed_intervals(
    intervals: DataFrame,
    start: str = "time_start",
    end: str = "time_end",
) -> DataFrame:
    """Parse typed bounds and flag usable intervals.

    Bounds are trimmed and parsed as dash- or slash-style UTC times; a null,
    empty or unparsable bound gives null. ``usable`` is true when both bounds
    parse and start <= end.
    """
    s, e = parse_timestamp(F.col(start)), parse_timestamp(F.col(end))
    out = intervals.withColumn(start, s).withColumn(end, e)
    usable = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    return out.withColumn("usable", F.coalesce(usable, F.lit(False)))


def interval(spark, start: str, end: str):
    """A one-row interval table from two typed bounds; bad bounds raise."""
    lo, hi = parse_bound(start), parse_bound(end)
    return spark.range(1).select(ts_literal(lo).alias("time_start"), ts_literal(hi).alias("time_end"))


def during(df: DataFrame, start: str, end: str, ts: str = "ts") -> DataFrame:
    """Rows whose time lies in [start, end], both typed bounds inclusive.

    The bounds are validated on the driver before any data is read and become
    literals, so the filter reaches the file scan. Reversed bounds select
    nothing; equal bounds select exactly that instant.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    return df.where((F.col(ts) >= ts_literal(lo)) & (F.col(ts) <= ts_literal(hi)))


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us))


def _spans(
    times: DataFrame, intervals: DataFrame, ts: str, start: str, end: str, width: int
) -> DataFrame:
    """Each usable interval once per time bucket ``__b`` that it touches.

    An interval lists the buckets between its bounds, or picks those that occur
    in ``times`` if they are fewer; so short intervals meet nothing of a long
    history, and one over centuries makes no more rows than the data has hours.
    Written to the checkpoint folder, as it is counted and then joined.
    """
    seen = times.agg(F.collect_set(_bucket(F.col(ts), width))).scalar()
    usable = intervals.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    )
    first, last = _bucket(F.col(start), width), _bucket(F.col(end), width)
    touched = F.when(last - first < F.size("__seen"), F.sequence(first, last)).otherwise(
        F.filter("__seen", lambda b: b.between(first, last))
    )
    checkpoint_root(times.sparkSession)
    return usable.withColumn("__seen", seen).withColumn("__b", F.explode(touched)).drop("__seen").checkpoint()


def _meet(left: DataFrame, spans: DataFrame, condition: Column | None, salts: int, broadcast_rows: int) -> DataFrame:
    """Join rows with bucket ``__tb`` to ``spans`` on the bucket and ``condition``."""
    same = F.col("__tb") == F.col("__b")
    if condition is not None:
        same = same & condition
    if spans.count() <= broadcast_rows:
        return left.join(F.broadcast(spans), same)
    left = left.withColumn("__s", F.pmod(F.xxhash64(*left.columns), F.lit(salts)))
    spans = spans.withColumn("__rs", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(spans, same & (F.col("__s") == F.col("__rs")))


def join_time_range(
    df: DataFrame,
    intervals: DataFrame,
    ts: str = "ts",
    start: str = "time_start",
    end: str = "time_end",
    bucket_seconds: int = 3600,
    salts: int = 16,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner range join: one row per (row of ``df``, interval) with start <= ts <= end.

    ``intervals`` must already hold timestamp bounds (see :func:`typed_intervals`);
    rows with a null bound or start > end match nothing. Output has the columns
    of ``df`` followed by the other columns of ``intervals``.
    """
    width = int(bucket_seconds) * 1_000_000
    extra = intervals.columns
    spans = _spans(df, intervals, ts, start, end, width)
    spans = spans.select(*[F.col(c).alias(f"__i_{c}") for c in extra], "__b")
    left = df.where(F.col(ts).isNotNull()).withColumn("__tb", _bucket(F.col(ts), width))
    inside = F.col(ts).between(F.col(f"__i_{start}"), F.col(f"__i_{end}"))
    return _meet(left, spans, inside, salts, broadcast_rows).select(
        *df.columns,
        *[F.col(f"__i_{c}").alias(c) for c in extra if c not in df.columns],
    )


def count_in_intervals(
    df: DataFrame,
    intervals: DataFrame,
    by: str,
    bucket_seconds: int = 3600,
    salts: int = 16,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` (``ts`` and ``by``) per interval and value of ``by``.

    Rows are counted per hour and value first, and intervals take whole hours
    from these counts. Only the first and last hour of an interval, where it
    covers a part, meet single rows. Returns ``interval_id``, ``by``, ``rows``.
    """
    width = int(bucket_seconds) * 1_000_000
    spans = _spans(df, intervals.select("interval_id", "time_start", "time_end"), "ts", "time_start", "time_end", width)
    whole = (F.unix_micros("time_start") <= F.col("__b") * width) & (
        F.unix_micros("time_end") >= (F.col("__b") + 1) * width - 1
    )
    rows = df.where(F.col("ts").isNotNull()).select(by, "ts", _bucket(F.col("ts"), width).alias("__tb"))
    hours = rows.groupBy(by, "__tb").agg(F.count(F.lit(1)).alias("rows"))
    inside = F.col("ts").between(F.col("time_start"), F.col("time_end"))
    parts = [
        _meet(hours, spans.where(whole), None, salts, broadcast_rows),
        _meet(rows.withColumn("rows", F.lit(1)), spans.where(~whole), inside, salts, broadcast_rows),
    ]
    both = parts[0].select("interval_id", by, "rows").union(parts[1].select("interval_id", by, "rows"))
    return both.groupBy("interval_id", by).agg(F.sum("rows").alias("rows"))
