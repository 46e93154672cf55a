"""Headed delimited fix files (comma or tab) with a fixed or inferred schema."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _check_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.globStatus(hpath):
        raise FileNotFoundError(f"no fix file or folder at {path}")


def fixes_schema(axis_order: str = "lonlat", id_type: T.DataType = T.LongType()) -> T.StructType:
    """Positional schema of a fix file: id, ts, then the two coordinates."""
    if axis_order not in ("lonlat", "latlon"):
        raise ValueError("axis_order must be 'lonlat' or 'latlon'")
    first, second = ("lon", "lat") if axis_order == "lonlat" else ("lat", "lon")
    return T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("ts", T.TimestampType()),
            T.StructField(first, T.DoubleType()),
            T.StructField(second, T.DoubleType()),
        ]
    )


def read_fixes(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    axis_order: str = "lonlat",
    ts_format: str = TS_FORMAT,
    mode: str = "PERMISSIVE",
    id_type: T.DataType = T.LongType(),
) -> DataFrame:
    """Read delimited fix files with a fixed schema bound by column position.

    Header names are ignored; ``axis_order`` says whether the file holds
    longitude or latitude first, and the result is always ``id, ts, lon, lat``.
    Times are UTC. In PERMISSIVE mode a field that does not parse becomes null
    in that column only. A missing path raises ``FileNotFoundError``.
    """
    _check_path(spark, path)
    df = (
        spark.read.schema(fixes_schema(axis_order, id_type))
        .option("header", header)
        .option("sep", sep)
        .option("mode", mode)
        .option("enforceSchema", True)
        .option("timestampFormat", ts_format)
        .option("timeZone", "UTC")
        .option("nanValue", "NaN")
        .csv(path)
    )
    return df.select("id", "ts", "lon", "lat")


def read_table(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read any headed delimited file, inferring column types from the data.

    Inference reads the data once more; prefer a fixed schema for large inputs.
    Times are read as UTC.
    """
    _check_path(spark, path)
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("sep", sep)
        .option("timeZone", "UTC")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a table as headed delimited text, one file per task."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).option(
        "emptyValue", ""
    ).csv(path)


__all__ = ["fixes_schema", "read_fixes", "read_table", "write_delimited"]
