"""Results do not depend on the physical strategy chosen for a join."""

from collections import Counter

from trackjoin.operators.spatial import build_zone_index, join_within
from trackjoin.operators.temporal import join_time_range, typed_intervals
from trackjoin.plans import tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_zone_join_shuffled_equals_broadcast(spark, sf001):
    fixes = tables.fixes(spark, sf001).select("id", "ts", "lon", "lat")
    zones = tables.zones(spark, sf001)
    wide = build_zone_index(zones)
    shuffled = build_zone_index(zones, broadcast_bytes=0, cell_size=0.004)
    assert wide.broadcast and not shuffled.broadcast
    a = join_within(fixes, wide).select("id", "ts", "zone_id")
    b = join_within(fixes.repartition(5), shuffled).select("id", "ts", "zone_id")
    assert rows(a) == rows(b)
    assert sum(rows(a).values()) > 0


def test_range_join_salted_equals_broadcast(spark, sf001):
    fixes = tables.fixes(spark, sf001).select("id", "ts")
    iv = typed_intervals(tables.intervals(spark, sf001)).where("usable").select("interval_id", "time_start", "time_end")
    a = join_time_range(fixes, iv)
    b = join_time_range(fixes, iv, bucket_seconds=600, salts=4, broadcast_rows=0)
    assert rows(a) == rows(b)
    assert sum(rows(a).values()) > 0
