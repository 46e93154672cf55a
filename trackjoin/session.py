"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "trackjoin") -> SparkSession:
    """A local session with the settings the library's tests and examples use."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir`` and must name storage that
    every executor sees. Only a local-mode session without the setting gets a
    fresh folder of its own under the system temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="trackjoin-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, "trackjoin", *parts, uuid.uuid4().hex)


#: Tables above this size are never spread: their scans have work for many cores.
SPREAD_BYTES = 1 << 30


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread a small scan that arrived in fewer partitions than there are cores.

    A small, single-file input would otherwise run a CPU-heavy step (such as the
    containment test) on one core. Larger tables pass through, however many
    cores the cluster has, as moving them would cost more than it gains.
    """
    target = parallelism or df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size <= SPREAD_BYTES and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
