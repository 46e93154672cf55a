"""Gaps between zones against a walk over each object's instants."""

from collections import defaultdict

from pyspark.sql import functions as F

from trackjoin.plans import batch, tables


def test_gaps_between_zones(spark, sf0001):
    located = defaultdict(lambda: defaultdict(set))
    fixes = tables.fixes(spark, sf0001).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    for r in fixes.select("id", F.unix_micros("ts").alias("t")).collect():
        located[r["id"]][r["t"]]
    for r in batch.join_within_all(spark, sf0001).select("id", F.unix_micros("ts").alias("t"), "zone_id").collect():
        if r["id"] is not None and r["t"] is not None:
            located[r["id"]][r["t"]].add(r["zone_id"])
    want = set()
    for i, sets in located.items():
        times = sorted(sets)
        entered = {t: sets[t] - (sets[times[n - 1]] if n else set()) for n, t in enumerate(times)}
        for n, t in enumerate(times[:-1]):
            if gone := sets[t] - sets[times[n + 1]]:
                c = next((u for u in times[n + 1 :] if entered[u]), None)
                want |= {(i, f, z, t, c, (c - t) / 1e6) for f in gone for z in entered[c]} if c else set()
    rows = batch.zone_pair_gaps(spark, sf0001).select(
        "id", "from_zone", "to_zone", F.unix_micros("left_ts"), F.unix_micros("entered_ts"), "seconds"
    ).collect()
    assert want and len(rows) == len(want) and {tuple(r) for r in rows} == want
