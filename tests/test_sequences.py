"""Bucketed sequence context equals a plain window over each whole object."""

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from trackjoin.operators.sequences import neighbours, sequence_context, time_bucket, usable_instants

UTC = dt.timezone.utc


def test_context_equals_plain_window(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for oid, n in [(0, 400), (1, 30), (2, 1), (3, 5)]:
        seconds = sorted(rnd.sample(range(0, 86_400 * 3), n))
        rows += [(oid, base + dt.timedelta(seconds=s), float(s)) for s in seconds]
    df = spark.createDataFrame(rows, "id long, ts timestamp, v double")
    # Ten-minute buckets cut every object into many pieces.
    got = sequence_context(df.withColumn("__b", time_bucket("ts", 600)), ["id"], "ts", "__b", ["v"], prev=True, nxt=True, index=True)
    got = {
        (r["id"], r["ts"]): (r["__prev"] and r["__prev"]["v"], r["__next"] and r["__next"]["v"], r["__idx"])
        for r in got.collect()
    }
    w = Window.partitionBy("id").orderBy("ts")
    want = {
        (r["id"], r["ts"]): (r["p"], r["n"], r["i"])
        for r in df.select(
            "id", "ts", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"), F.row_number().over(w).alias("i")
        ).collect()
    }
    assert got == want


def test_usable_instants_of_odd_rows(spark):
    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    nan = float("nan")
    rows = [
        (1, at, 5.0, 6.0), (1, at, 5.0, 6.0), (2, at, 5.0, 6.0), (2, at, 5.0, 7.0), (3, at, 0.0, 6.0), (3, at, -0.0, 6.0),
        (0, at, 5.0, 6.0), (None, at, 5.0, 6.0), (4, None, 5.0, 6.0), (5, at, None, 6.0), (6, at, nan, 6.0), (7, at, 0.0, 0.0),
        (8, at, None, 6.0), (8, at, 5.0, 6.0),
    ]
    fixes = spark.createDataFrame(rows, "id long, ts timestamp, lon double, lat double")
    assert sorted((r["id"], r["lon"], r["lat"]) for r in usable_instants(fixes).collect()) == [
        (0, 5.0, 6.0), (1, 5.0, 6.0), (3, 0.0, 6.0), (8, 5.0, 6.0)
    ]
    assert usable_instants(fixes.limit(0)).collect() == []


def test_instants_move_once_for_their_neighbours(spark, sf001):
    fixes = spark.read.parquet(f"{sf001}/fixes.parquet")
    plan = neighbours(usable_instants(fixes), ["id"], "ts", "__b", ["lon"])._jdf.queryExecution().executedPlan().toString()
    # Apart from the first exchange, which both sides share, only summaries of buckets move.
    assert len(re.findall("Exchange hashpartitioning.*REPARTITION_BY_COL", plan)) == 2
    moved = re.findall(r"Exchange hashpartitioning\((.*?), \d+\), ENSURE_REQUIREMENTS", plan)
    assert 1 <= len(moved) <= 2 and not any("ts#" in keys for keys in moved)
