"""Writing fix tables: day-partitioned tables, clean/quarantine splits and a
keyed track store merged by (id, ts).

Tables are Parquet folders. A rerun replaces exactly the partitions that it writes
and leaves the others alone. Tables that are updated while others read them, or by
jobs that may stop half-way, keep versions: an update writes its partitions to a
new folder, and readers take each partition from the latest finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackjoin.functions.timeparse import day_of


def _overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def write_by_day(fixes: DataFrame, path: str) -> None:
    """Write every row to a table partitioned by the UTC day of ``ts``.

    Rows with a null ``ts`` go to the null-day partition. Rows are clustered by
    day within each task, so a task keeps one file open at a time and no
    day is funnelled through a single task.
    """
    dated = fixes.withColumn("day", day_of("ts"))
    _overwrite_partitions(dated.sortWithinPartitions("day"), path, "day")


def rows_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Rows per partition of a day-partitioned table, read back from storage."""
    return spark.read.parquet(path).groupBy("day").agg(F.count("*").alias("rows"))


def write_split(df: DataFrame, reason: str, clean_path: str, quarantine_path: str) -> None:
    """Write rows with a null ``reason`` to the clean table, the rest to quarantine."""
    df.where(F.col(reason).isNull()).drop(reason).write.mode("overwrite").parquet(clean_path)
    df.where(F.col(reason).isNotNull()).write.mode("overwrite").parquet(quarantine_path)


STORE_COLUMNS = ["id", "ts", "lon", "lat", "source"]


def _one_per_key(fixes: DataFrame, source: str) -> DataFrame:
    """One row per (id, ts): the smallest position, a complete one if there is any."""
    keyed = fixes.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    incomplete = (F.col("lon").isNull() | F.col("lat").isNull()).alias("incomplete")
    return keyed.groupBy("id", "ts").agg(F.min(F.struct(incomplete, "lon", "lat")).alias("p")).select(
        "id", "ts", "p.lon", "p.lat", F.lit(source).alias("source")
    )


def _finished_versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(marks))


def write_version(df: DataFrame, path: str, partition_by: str, version: int) -> None:
    """Publish the partitions in ``df`` as ``version``, all at once when it is finished.

    Writing a version again replaces it. Earlier versions stay for readers that
    hold them; whoever owns the table may delete those no partition is read from.
    """
    df.sortWithinPartitions(partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(
        f"{path}/version={version}"
    )


def read_latest(spark: SparkSession, path: str, partition_by: str, before: int | None = None) -> DataFrame | None:
    """Each partition from the latest finished version; None if there is no version.

    ``before`` leaves out that version and later ones.
    """
    found = [v for v in _finished_versions(spark, path) if before is None or v < before]
    if not found:
        return None
    rows = spark.read.option("basePath", path).parquet(*[f"{path}/version={v}" for v in found])
    latest = rows.groupBy(partition_by).agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(latest), [partition_by, "version"], "left_semi").drop("version")


def write_changes(rows: DataFrame, path: str, keys: list[str], version: int, snapshot_every: int = 64) -> None:
    """Record the new rows of some keys, one row a key, as ``version``.

    The cost follows the rows given, not the size of the table. Every
    ``snapshot_every`` versions the whole table is written once, so that readers
    start from there. Writing a version again replaces it.
    """
    rows.write.mode("overwrite").parquet(f"{path}/changes/version={version}")
    if version % snapshot_every == snapshot_every - 1:
        read_changes(rows.sparkSession, path, keys, rows.schema, before=version).write.mode("overwrite").parquet(
            f"{path}/whole/version={version}"
        )


def read_changes(
    spark: SparkSession, path: str, keys: list[str], schema: StructType, before: int | None = None
) -> DataFrame:
    """The latest row of every key written by :func:`write_changes`; empty before the first.

    ``before`` starts from a snapshot older than that version.
    """
    whole = [v for v in _finished_versions(spark, f"{path}/whole") if before is None or v < before][-1:]
    since = whole[0] if whole else -1
    folders = [f"{path}/whole/version={v}" for v in whole]
    folders += [f"{path}/changes/version={v}" for v in _finished_versions(spark, f"{path}/changes") if v > since]
    if not folders:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.names if c not in keys]
    # The version is the folder's name; a snapshot holds one row a key, older than all changes after it.
    version = F.regexp_extract("_metadata.file_path", r"version=(\d+)/[^/]*$", 1).cast("long")
    rows = spark.read.schema(schema).parquet(*folders).select(*keys, F.struct(*values).alias("row"), version.alias("at"))
    return rows.groupBy(*keys).agg(F.max_by("row", "at").alias("row")).select(*keys, "row.*").select(*schema.names)


def upsert(
    spark: SparkSession, updates: DataFrame, path: str, keys: list[str], partition_by: str, version: int
) -> None:
    """Replace or insert ``updates`` rows by ``keys`` in a table with versions.

    ``updates`` must carry ``partition_by`` and hold one row per key. Only the
    partitions that they touch are read and written. A stop at any point leaves
    the table as it was; applying the same updates again gives the same table.
    """
    if updates.isEmpty():
        return
    current = read_latest(spark, path, partition_by, before=version)
    if current is not None:
        touched = updates.select(partition_by).distinct()
        kept = current.join(F.broadcast(touched), partition_by, "left_semi").join(
            updates.select(*keys), keys, "left_anti"
        )
        updates = updates.unionByName(kept)
    write_version(updates, path, partition_by, version)


def create_store(fixes: DataFrame, path: str, source: str = "a") -> None:
    """Create a track store: one row per (id, ts), partitioned by UTC day."""
    write_version(_one_per_key(fixes, source).withColumn("day", day_of("ts")), path, "day", 0)


def merge_into_store(spark: SparkSession, updates: DataFrame, path: str, source: str = "b") -> None:
    """Upsert ``updates`` into the store at ``path`` by (id, ts); updates win."""
    rows = _one_per_key(updates, source).withColumn("day", day_of("ts"))
    upsert(spark, rows, path, ["id", "ts"], "day", _finished_versions(spark, path)[-1] + 1)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return read_latest(spark, path, "day").select(*STORE_COLUMNS)
