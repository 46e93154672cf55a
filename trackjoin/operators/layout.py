"""Fixes stored by place and time, so that a map window reads few files.

Rows are sorted along a curve that visits near places and times one after another:
the bits of longitude, latitude and hour take turns in its key. A small table
beside the files tells which window each of them covers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackjoin.functions.timeparse import parse_bound, ts_literal

_BITS = 20
_CELLS = 1 << _BITS
_HOUR_US = 3_600_000_000
BOX = ("lon", "lat", "ts")


def _spread_bits(v: Column) -> Column:
    """The bits of a number below 2**20, each followed by two zeros."""
    for half in (16, 8, 4, 2, 1):
        # The upper half of every block of bits moves up by as many places as two halves take.
        low = sum(((1 << half) - 1) << at for at in range(0, 63, 6 * half))
        keep, move = low & (2**63 - 1), (low << half) & (2**63 - 1)
        v = v.bitwiseAND(F.lit(keep)).bitwiseOR(F.shiftleft(v.bitwiseAND(F.lit(move)), 2 * half))
    return v


def curve_key(lon: Column, lat: Column, ts: Column) -> Column:
    """Place of a fix on the curve; null if one of its values is null or NaN."""

    def cell(v: Column) -> Column:
        return F.when(~F.isnan(v), F.greatest(F.least(F.floor(v), F.lit(_CELLS - 1)), F.lit(0)).cast("long"))

    x, y = (cell((v + half) * (_CELLS / (2 * half))) for v, half in ((lon, 180.0), (lat, 180.0)))
    hour = cell((F.unix_micros(ts) / _HOUR_US + _CELLS / 2).cast("double"))
    return _spread_bits(x) + F.shiftleft(_spread_bits(y), 1) + F.shiftleft(_spread_bits(hour), 2)


def write_by_place(fixes: DataFrame, path: str, rows_per_file: int = 2_000_000, least_files: int = 64) -> None:
    """Store every fix at ``path``: files along the curve, and what each covers.

    Fixes without a place on the curve are kept in files of their own. Ranges of the
    curve are drawn from a sample, so busy places get more files, not larger ones.
    """
    files = max(least_files, math.ceil(fixes.count() / rows_per_file))
    keyed = fixes.withColumn("__key", curve_key(F.col("lon"), F.col("lat"), F.col("ts")))
    # A salt splits the rows of one busy cell, or without any, over several files.
    keyed = keyed.withColumn("__salt", F.xxhash64(*fixes.columns))
    placed = keyed.repartitionByRange(files, "__key", "__salt").sortWithinPartitions("__key", "ts")
    placed.withColumn("placed", F.col("__key").isNotNull().cast("int")).drop("__key", "__salt").write.partitionBy("placed").parquet(
        f"{path}/fixes"
    )
    spark = fixes.sparkSession
    stored = spark.read.parquet(f"{path}/fixes").where("placed = 1")
    edges = [f(c).alias(f"{name}_{c}") for c in BOX for name, f in (("min", F.min), ("max", F.max))]
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*edges).coalesce(1).write.parquet(f"{path}/files")


def files_in_box(
    spark: SparkSession, path: str, west: float, south: float, east: float, north: float, start: str, end: str
) -> list[str]:
    """The files of a store that may hold fixes of a window."""
    lo, hi = ts_literal(parse_bound(start)), ts_literal(parse_bound(end))
    windows = zip(BOX, ((F.lit(west), F.lit(east)), (F.lit(south), F.lit(north)), (lo, hi)))
    meets = F.lit(True)
    for c, (low, high) in windows:
        meets = meets & (F.col(f"min_{c}") <= high) & (F.col(f"max_{c}") >= low)
    return [r["file"] for r in spark.read.parquet(f"{path}/files").where(meets).select("file").collect()]


def read_box(
    spark: SparkSession, path: str, west: float, south: float, east: float, north: float, start: str, end: str
) -> DataFrame:
    """Fixes of a store inside a window and time range, all bounds inclusive.

    Reversed bounds select nothing; a time that does not parse is an error.
    """
    lo, hi = ts_literal(parse_bound(start)), ts_literal(parse_bound(end))
    files = files_in_box(spark, path, west, south, east, north, start, end)
    schema = spark.read.parquet(f"{path}/fixes").drop("placed").schema
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return rows.where(
        F.col("lon").between(west, east) & F.col("lat").between(south, north) & F.col("ts").between(lo, hi)
    )
