"""As-of join: what another source last said about an object at some time.

A window over a whole object would send every row of a busy id to one task. So
rows of both sources meet per object and time bucket, and what a bucket knows
at its end is handed to the later buckets of the object by a small summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.operators.sequences import DEFAULT_BUCKET_SECONDS, time_bucket, usable_instants


def position_as_of(fixes: DataFrame, seen: DataFrame, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every row of ``fixes`` with the latest usable instant of ``seen`` up to its time.

    Adds ``b_ts, b_lon, b_lat``, null where ``seen`` has no usable instant (see
    :func:`sequences.usable_instants`) of the object at or before then, and for
    rows without id or time. Later rows of ``seen`` never change a result.
    """
    known = F.struct(F.col("ts").alias("b_ts"), F.col("lon").alias("b_lon"), F.col("lat").alias("b_lat"))
    row = F.struct(*fixes.columns)
    marks = usable_instants(seen, seconds).select("id", "ts", "__b", known.alias("__seen"))
    dated = fixes.where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    asking = dated.select("id", "ts", time_bucket("ts", seconds).alias("__b"), row.alias("__row"))
    both = asking.unionByName(marks, allowMissingColumns=True)

    # At equal times the mark comes first, as null rows do.
    so_far = Window.partitionBy("id", "__b").orderBy("ts", F.col("__row").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = both.withColumn("__inside", F.last("__seen", ignorenulls=True).over(so_far)).where("__row is not null")

    # The latest mark of each bucket: structs compare by time first.
    ends = both.groupBy("id", "__b").agg(F.max("__seen").alias("__end"))
    before = Window.partitionBy("id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("id", "__b", F.last("__end", ignorenulls=True).over(before).alias("__before"))

    found = F.coalesce("__inside", "__before")
    out = inside.join(ends, ["id", "__b"]).select("__row", found.alias("__found")).select("__row.*", "__found.*")
    undated = fixes.where(F.col("id").isNull() | F.col("ts").isNull())
    return out.unionByName(undated, allowMissingColumns=True)
