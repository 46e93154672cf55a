"""Data-quality operators for fix tables: validation, repeats, conflicts, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackjoin.functions.geometry import is_finite, is_valid_position

REASONS = ("missing", "not_finite", "out_of_range", "no_fix")


def validate(fixes: DataFrame) -> DataFrame:
    """Tag each row with the first rule it breaks, or null when valid.

    Rules in order: 'missing' (any null column), 'not_finite' (NaN or infinite
    coordinate), 'out_of_range' (off the globe), 'no_fix' (exactly (0, 0)).
    """
    lon, lat = F.col("lon"), F.col("lat")
    reason = (
        F.when(
            F.col("id").isNull() | F.col("ts").isNull() | lon.isNull() | lat.isNull(),
            F.lit("missing"),
        )
        .when(~is_finite(lon) | ~is_finite(lat), F.lit("not_finite"))
        .when(~lon.between(-180.0, 180.0) | ~lat.between(-90.0, 90.0), F.lit("out_of_range"))
        .when((lon == 0.0) & (lat == 0.0), F.lit("no_fix"))
    )
    return fixes.select("id", "ts", "lon", "lat", reason.alias("reason"))


def dedupe(fixes: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls and NaN equals NaN."""
    return fixes.select("id", "ts", "lon", "lat").dropDuplicates()


def conflicting(fixes: DataFrame) -> DataFrame:
    """(id, ts) keys holding two or more distinct non-null positions."""
    keyed = fixes.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    pos = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct("lon", "lat"))
    return (
        keyed.groupBy("id", "ts")
        .agg(F.count("*").alias("rows"), F.count_distinct(pos).alias("positions"))
        .where(F.col("positions") >= 2)
    )


def vehicle_extent(fixes: DataFrame) -> DataFrame:
    """Per id: rows, distinct instants, time span and the box of valid positions."""
    valid = is_valid_position()
    vlon = F.when(valid, F.col("lon"))
    vlat = F.when(valid, F.col("lat"))
    return (
        fixes.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("ts").alias("instants"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(vlon).alias("min_lon"),
            F.min(vlat).alias("min_lat"),
            F.max(vlon).alias("max_lon"),
            F.max(vlat).alias("max_lat"),
        )
    )


def latest_position(fixes: DataFrame) -> DataFrame:
    """Per id: its greatest ts and the position of one row at that instant.

    ``max_by`` is a mergeable aggregate, so a busy id is reduced in parts
    before the shuffle.
    """
    keyed = fixes.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return (
        keyed.groupBy("id")
        .agg(F.max_by(F.struct("ts", "lon", "lat"), "ts").alias("r"))
        .select("id", F.col("r.ts").alias("last_ts"), F.col("r.lon").alias("lon"), F.col("r.lat").alias("lat"))
    )


def count_quantiles(fixes: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of rows per non-null id."""
    per_id = fixes.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("n"))
    probs = [float(p) for p in probabilities]
    q = per_id.agg(F.percentile_approx("n", probs, accuracy).alias("v"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").cast("bigint").alias("value"))
