"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size is the number of copies each of its documents
should get. The whole part is certain; the fraction is rounded up or down by
pivotal rounding: two documents exchange words, one up and one down, until one
of them is whole. The words of a source are kept at each exchange, and its last
document goes to the nearer side, so a source misses its target by half a
document at most; exchanges leave each document its share on average.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.llm.common import WORD, cut, draw, join_same
from trackjoin.llm.sharding import number_within


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target size of each source, from ``sizes`` (source, size).

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``total`` times all sizes by them. No target exceeds ``most`` times
    the size of its source; the excess goes to the others by weight. Returns
    source, source_size, target. One row per source meets in one task here.
    """
    every = Window.partitionBy(F.lit(0))
    ordered = every.orderBy(F.col("source").asc_nulls_last())
    by_ratio = every.orderBy("ratio", "place")
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")
    )
    filled = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(most))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("full", F.sum("most").over(by_ratio) - F.col("most"))
        .withColumn("open", F.sum("weight").over(every) - F.sum("weight").over(by_ratio) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) * total - F.col("full")) / F.col("open"))
    )
    # The level holds from the first source, by ratio, that it does not fill.
    first = F.min(
        F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level"))
    ).over(every)
    return filled.withColumn("share", first["level"]).select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("most"), F.col("share") * F.col("weight")), F.col("most")).alias("target"),
    )


def _exchange(items: Column, seed: int) -> Column:
    """Round an array of items (keys, mass, part) to whole parts, all but one.

    Returns the last item's index ``at`` with its ``part``, and ``done``: index
    and 0 or 1 of each other item.
    """

    def settle(state: Column, i: Column) -> Column:
        a, b = items[state["at"]], items[i]
        a_has, a_lacks = a["mass"] * state["part"], a["mass"] * (1 - state["part"])
        b_has, b_lacks = b["mass"] * b["part"], b["mass"] * (1 - b["part"])
        up, down = F.least(a_lacks, b_has), F.least(a_has, b_lacks)
        rises = draw(a["key"], b["key"], F.lit(seed)) * (up + down) < down

        def result(settled: Column, value: int, at: Column, part: Column) -> Column:
            return F.struct(
                at.cast("int").alias("at"),
                F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"),
                F.array_append(
                    state["done"],
                    F.struct(settled.cast("int").alias("at"), F.lit(value).alias("up")),
                ).alias("done"),
            )

        return (
            F.when(rises & (a_lacks <= b_has), result(state["at"], 1, i, (b_has - up) / b["mass"]))
            .when(rises, result(i, 0, state["at"], (a_has + up) / a["mass"]))
            .when(a_has <= b_lacks, result(state["at"], 0, i, (b_has + down) / b["mass"]))
            .otherwise(result(i, 1, state["at"], (a_has - down) / a["mass"]))
        )

    start = F.struct(
        F.lit(0).alias("at"),
        items[0]["part"].alias("part"),
        F.array().cast("array<struct<at:int,up:int>>").alias("done"),
    )
    rest = F.slice(F.sequence(F.lit(0), F.size(items) - 1), 2, F.greatest(F.size(items) - 1, F.lit(0)))
    return F.aggregate(rest, start, settle)


def _shares(documents: DataFrame, targets: DataFrame, seed: int, chunk: int) -> DataFrame:
    """How often the mix takes the rows of each item, the rows equal in doc_id, source and size.

    Returns doc_id, source, size, rows (how many there are), source_size,
    target, whole and more: each row is taken ``whole`` times, and ``more`` of
    them once more. Of the rows that an item's share rounds up, all but one are
    certain; only that one takes part in the exchange.

    Items meet in hashed chunks of about ``chunk``; what each chunk leaves
    unrounded goes up a tree of chunks until one item per source is left.
    """
    keys = ["doc_id", "source", "size"]
    items = documents.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    counts = items.groupBy("source").agg(F.count(F.lit(1)).alias("items"))
    rates = cut(
        targets.join(counts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("chunks", F.ceil(F.col("items") / chunk))
        .select(F.col("source").alias("_source"), "source_size", "target", "chunks")
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = (
        items.join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(rate).cast("int"))
        .withColumn("more", F.floor((rate - F.col("whole")) * F.col("rows")))
        .withColumn("part", (rate - F.col("whole")) * F.col("rows") - F.col("more"))
        .withColumn("key", F.xxhash64("doc_id", "size", F.lit(seed)))
    )
    carried = F.struct(
        "key", *keys, "rows", "source_size", "target", "whole", "more",
        F.col("size").cast("double").alias("mass"), "part",
    )
    open_part = (F.col("part") > 0) & (F.col("size") > 0)
    certain = rated.filter(~open_part).withColumn("up", (draw(F.col("key"), F.lit(1)) < F.col("part")).cast("int"))
    level = rated.filter(open_part).select(
        "source", F.pmod("key", F.col("chunks")).alias("chunk"), carried.alias("item")
    )
    out = ["doc_id", "source", "size", "rows", "source_size", "target", "whole"]
    settled = [certain.select(*out, (F.col("more") + F.col("up")).alias("more"))]
    left = rates.agg(F.max("chunks")).first()[0] or 0
    while left:
        # Sorting makes the order of the exchanges, and so the result, repeatable.
        level = cut(
            level.groupBy("source", "chunk")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .withColumn("end", _exchange(F.col("items"), seed))
        )
        done = level.select("items", F.explode("end.done").alias("one")).select(
            F.col("items")[F.col("one.at")].alias("item"), F.col("one.up").alias("up")
        )
        last = level.select(
            "source",
            F.floor(F.col("chunk") / chunk).alias("chunk"),
            F.col("items")[F.col("end.at")].withField("part", F.col("end.part")).alias("item"),
        )
        if left == 1:
            up = (F.col("item.part") >= 0.5).cast("int")
            done = done.unionByName(last.select("item", up.alias("up")))
        settled.append(
            done.select(*(F.col(f"item.{c}") for c in out), (F.col("item.more") + F.col("up")).alias("more"))
        )
        level, left = last, 0 if left == 1 else -(-left // chunk)
    return reduce(DataFrame.unionByName, settled)


def copies(
    documents: DataFrame, targets: DataFrame, seed: int = 17, chunk: int = 128
) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has doc_id, source, size. Returns doc_id, source, size, rows,
    source_size, target, copies. Rows equal in the first three may get numbers
    of copies one apart; ``rows`` says how many of them get this one. Documents
    without words follow their source's rate by a draw of their own.
    """
    fewer = F.struct((F.col("rows") - F.col("more")).alias("rows"), F.col("whole").alias("copies"))
    more = F.struct(F.col("more").alias("rows"), (F.col("whole") + 1).alias("copies"))
    return (
        _shares(documents, targets, seed, chunk)
        .withColumn("taken", F.explode(F.filter(F.array(fewer, more), lambda x: x["rows"] > 0)))
        .select("doc_id", "source", "size", "taken.rows", "source_size", "target", "taken.copies")
    )


def mix(documents: DataFrame, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target.

    Sizes are words. Returns the columns of ``documents``, one row per copy.
    """
    sized = documents.withColumn("_size", word_count(F.col("text")))
    light = sized.select("doc_id", "source", F.col("_size").alias("size"))
    keys = ["doc_id", "source", "_size"]
    shares = cut(
        _shares(light, source_targets(light), seed, 128).select(
            "doc_id", "source", *(F.col(c).alias(f"_{c}") for c in ("size", "rows", "whole", "more"))
        )
    )

    def repeated(rows: DataFrame, once_more: Column) -> DataFrame:
        every = F.explode(F.array_repeat(F.lit(0), F.col("_whole") + once_more.cast("int"))).alias("_copy")
        return rows.select(*documents.columns, every).drop("_copy")

    # Only rows that are equal in their keys but not taken equally often need a number.
    uneven = (F.col("_more") > 0) & (F.col("_more") < F.col("_rows"))
    mixed = repeated(join_same(sized, shares.filter(~uneven), keys), F.col("_more") > 0)
    split = shares.filter(uneven)
    if split.isEmpty():
        return mixed
    items = join_same(sized, split, keys).withColumn("_item", F.struct(*keys))
    return mixed.unionByName(repeated(number_within(items, "_item", into="_at"), F.col("_at") < F.col("_more")))
