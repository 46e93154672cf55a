"""Rows that limits once dropped, and writes without usable rows."""

import os

from pyspark.sql import functions as F

from trackjoin.functions.timeparse import parse_timestamp
from trackjoin.operators.copresence import connected_components
from trackjoin.operators.spatial import build_zone_index, join_within
from trackjoin.operators.store import create_store, merge_into_store, read_store
from trackjoin.session import checkpoint_root, work_path


def _fixes(spark, rows):
    typed = spark.createDataFrame(rows, "id long, ts string, lon double, lat double")
    return typed.withColumn("ts", F.to_timestamp("ts"))


def test_any_number_of_fraction_digits(spark):
    text = spark.createDataFrame([("2024-03-01 00:00:01.12345678901234",), ("2024/03/01 00:00:01.5",)], "t string")
    rows = text.select(F.unix_micros(parse_timestamp("t")) % 1_000_000).collect()
    assert [r[0] for r in rows] == [123456, 500000]


def test_zone_with_huge_coordinates(spark):
    ring = [(-5e12, -5e12), (5e12, -5e12), (5e12, 5e12), (-5e12, 5e12), (-5e12, -5e12)]
    zones = spark.createDataFrame([(1, [ring])], "zone_id long, rings array<array<struct<x:double,y:double>>>")
    fixes = _fixes(spark, [(1, "2024-03-01", 3e12, -2e12), (2, "2024-03-01", 6e12, 0.0), (3, "2024-03-01", 1.0, 1.0)])
    assert sorted(r["id"] for r in join_within(fixes, build_zone_index(zones)).collect()) == [1, 3]


def test_long_chain_is_one_component(spark):
    checkpoint_root(spark)
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r["group_id"] for r in connected_components(chain).collect()} == {0}


def test_update_without_usable_key_changes_nothing(spark):
    path = work_path(spark, "store_test")
    create_store(_fixes(spark, [(1, "2024-03-01", 2.0, 3.0), (1, "2024-03-01", None, 1.0), (1, "2024-03-01", 1.0, 9.0)]), path)
    merge_into_store(spark, _fixes(spark, [(None, "2024-03-01", 1.0, 1.0)]), path)
    assert [(r["lon"], r["lat"]) for r in read_store(spark, path).collect()] == [(1.0, 9.0)]
