"""Loading the standard tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackjoin.session import spread

FIX_COLUMNS = ["id", "ts", "lon", "lat"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def fixes(spark: SparkSession, folder: str, name: str = "fixes", cpu_heavy: bool = False) -> DataFrame:
    """A fix table as ``id, ts, lon, lat`` whatever its stored column order.

    ``cpu_heavy`` spreads a table that was read into fewer partitions than the
    session has cores, for jobs whose per-row work (containment tests)
    dominates; a large table is left as read.
    """
    df = table(spark, folder, name).select(*FIX_COLUMNS)
    return spread(df) if cpu_heavy else df


def fixes_b(spark: SparkSession, folder: str, cpu_heavy: bool = False) -> DataFrame:
    return fixes(spark, folder, "fixes_b", cpu_heavy)


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "zones")


def intervals(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "intervals")


def point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(table(spark, folder, "point_lines"))
