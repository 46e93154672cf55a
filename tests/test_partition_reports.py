"""Partition counts of tables and the cached zone layer."""

from collections import defaultdict

from trackjoin.plans import batch


def test_partition_report_accounts_for_every_row(spark, sf0001):
    stages = defaultdict(list)
    for r in batch.partition_report(spark, sf0001, n=5).collect():
        stages[r["table"], r["stage"]].append(r)
    for table in ("fixes", "fixes_b"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet").count()
        for stage in ("as_read", "spread"):
            found = stages[table, stage]
            assert sum(r["rows"] for r in found) == rows
            assert {r["partitions"] for r in found} == {max(r["partition"] for r in found) + 1}
        assert len(stages[table, "spread"]) == 5


def test_zone_layer_is_kept_in_memory(spark, sf0001):
    zones = batch.cached_zones(spark, sf0001)
    assert zones.is_cached and zones.count() == spark.read.parquet(f"{sf0001}/zones.parquet").count()
    assert "InMemoryTableScan" in zones._jdf.queryExecution().executedPlan().toString()
    zones.unpersist()
