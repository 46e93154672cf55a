"""Sharding, mixing and site lines against direct computations."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_rows
from trackjoin.llm import mixing, sharding, site_lines


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(3000).withColumnRenamed("id", "doc_id")
    for shards in (1, 7, 40, 100):
        rows = sharding.shard(sharding.shard(ids, shards), shards + 1, into="grown").collect()
        moved = [r for r in rows if r["shard"] != r["grown"]]
        assert {r["grown"] for r in moved} == {shards}
        assert len(moved) == pytest.approx(3000 / (shards + 1), rel=0.5)
        assert max(Counter(r["shard"] for r in rows).values()) < 2.5 * 3000 / shards
    with pytest.raises(ValueError):
        sharding.shard(ids, 0)


def test_numbers_have_no_gaps_even_for_repeated_rows(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("shard"), (F.col("id") % 50).alias("doc_id"))
    for group in range(3):
        slots = sorted(r["slot"] for r in sharding.number_within(rows, "shard").filter(f"shard = {group}").collect())
        assert slots == list(range(rows.filter(f"shard = {group}").count()))


def _filled(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Targets by resharing the excess until no source is above its most."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        open_ = [s for s in order if s not in full]
        level = (total - sum(2 * sizes[s] for s in full)) / max(1, sum(weight[s] for s in open_))
        above = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not above:
            return {s: 2 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= above


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i * i % 5}" if i % 11 else None, 5 + i * 37 % 90) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = mixing.copies(sizes, mixing.source_targets(sizes)).collect()
    assert sorted(r["doc_id"] for r in taken) == list(range(3000))
    totals = Counter()
    for _, source, size in rows:
        totals[source] += size
    want = _filled(totals)
    for source in totals:
        mine = [r for r in taken if r["source"] == source]
        assert mine[0]["target"] == pytest.approx(want[source])
        assert abs(sum(r["copies"] * r["size"] for r in mine) - want[source]) <= 95
    assert {r["copies"] for r in taken} <= {0, 1, 2}
    again = mixing.copies(sizes.repartition(5), mixing.source_targets(sizes)).collect()
    assert sorted(map(str, again)) == sorted(map(str, taken))


def test_mix_of_odd_rows_keeps_columns_and_repeats_whole_rows(spark):
    docs = documents(spark, odd_rows())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    known = {tuple(r) for r in docs.collect()}
    assert all(tuple(r) in known for r in mixed.collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_site_lines_against_direct_count(spark):
    pages = [(i, f"menu\nbody {i}\n\nshared {i % 9}", "x" if i % 4 else None) for i in range(60)] + [(99, None, "x"), (98, "menu", "y")]
    got = {r["doc_id"]: r for r in site_lines.drop_site_lines(documents(spark, pages), F.col("source"), ratio=0.5).collect()}
    assert len(got) == len(pages)
    for i, text, _ in pages[:60]:
        assert got[i]["text"] == text.removeprefix("menu\n") and got[i]["n_removed"] == 1
    # One page is too few to call its line boilerplate.
    assert got[99]["text"] is None and got[98]["text"] == "menu"
    assert site_lines.drop_site_lines(documents(spark, []), F.col("source")).count() == 0


def test_a_template_line_goes_from_every_site(spark):
    # Invented sites of 500 pages; the line is on 66, 43 and 5 of them, and on too few of the last.
    often = {"a": 66, "b": 43, "c": 5, "d": 2}
    pages = [(i, f"body {s} {i}" + "\nshare this" * (i < n), s) for s, n in often.items() for i in range(500)]
    got = site_lines.drop_site_lines(documents(spark, pages), F.col("source")).groupBy("source").agg(F.sum("n_removed"))
    assert dict(got.collect()) == often | {"d": 0}


def test_repeated_documents_meet_the_target(spark):
    # Invented: one source is a single document ten times over, the other has two texts under one id.
    rows = [(1, "a b c", "x")] * 10 + [(2, "d e", "y"), (2, "f g", "y")] * 5
    sizes = spark.createDataFrame([(i, s, len(t.split())) for i, t, s in rows], "doc_id long, source string, size long")
    targets = spark.createDataFrame([("x", 30, 39.0), ("y", 20, 14.0)], "source string, source_size long, target double")
    taken = mixing.copies(sizes, targets).groupBy("source").agg(F.sum(F.col("copies") * F.col("rows") * F.col("size")), F.sum("rows"))
    assert {r[0]: (r[1], r[2]) for r in taken.collect()} == {"x": (39, 10), "y": (14, 10)}
    docs = documents(spark, rows)
    light = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    want = {r["source"]: r["target"] for r in mixing.source_targets(light).collect()}
    mixed = mixing.mix(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text")))).collect()
    assert len(mixed) == 2 and all(abs(n - want[s]) <= 1.5 for s, n in mixed)


def test_word_count(spark):
    texts = [" a\tb\n", "", None, "é x y"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text"))).collect()
    assert [r[0] for r in rows] == [len((t or "").encode().split()) for t in texts]
