"""Runs of an object's instants, against a plain walk over each object."""

import datetime as dt
import random

from trackjoin.operators.sequences import usable_instants
from trackjoin.operators.trips import track_runs

START = dt.datetime(2024, 3, 1)


def test_runs_across_time_buckets(spark):
    rnd = random.Random(5)
    # Object 1 goes on for days, the others fall silent often, 4 reports less than once a bucket.
    seconds = {1: range(0, 200_000, 290), 2: rnd.sample(range(40_000), 200), 3: rnd.sample(range(9_000), 60), 4: range(0, 90_000, 1_300)}
    rows = [(i, START + dt.timedelta(seconds=s), 1.0 + s * 1e-5, 2.0) for i, some in seconds.items() for s in some]
    want, before = {}, None
    for id_, ts, *_ in sorted(rows):
        if not before or before[0] != id_ or (ts - before[1]).total_seconds() > 300:
            run = ts
        want[id_, ts] = run
        before = id_, ts
    fixes = spark.createDataFrame(rows + rows[:50], "id long, ts timestamp, lon double, lat double")
    runs = track_runs(usable_instants(fixes), lambda metres, seconds: seconds <= 300)
    found = runs.collect()
    assert len(found) == len(want) and {(r["id"], r["ts"]): r["run"] for r in found} == want
    assert all((r["metres"] > 0) == (r["run"] != r["ts"]) for r in found)
    # Stored whole: reading them again moves no row.
    assert "Exchange" not in runs._jdf.queryExecution().executedPlan().toString()


def test_no_instants(spark):
    none = spark.createDataFrame([(None, START, 1.0, 2.0)], "id long, ts timestamp, lon double, lat double")
    assert track_runs(usable_instants(none), lambda metres, seconds: seconds <= 300).collect() == []
