"""Line dedup by site: lines that recur over a site's pages are boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackjoin.llm.common import cut

#: So many boilerplate lines are sent to all tasks; with more, pages go to the lines.
MOST_SENT = 1_000_000


def _keys(text: Column) -> Column:
    """Hashes of the trimmed lines of a text."""
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def boilerplate(pages: DataFrame, ratio: float = 0.001, least: int = 3) -> DataFrame:
    """``site`` and ``lines``, the hashes of its boilerplate lines.

    A line is boilerplate if more than ``ratio`` of the site's pages, and at
    least ``least``, contain it. Template lines are on a few pages in a hundred
    or more, so the default ``ratio`` lies far below them, and ``least`` alone
    decides on sites of up to 3,000 pages. A site's list has at most the mean
    number of lines over ``ratio``.
    """
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    found = (
        pages.select("site", F.explode(F.array_distinct(_keys(F.col("text")))).alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("on"))
        .filter((F.col("on") >= least) & (F.col("line") != F.xxhash64(F.lit(""))))
    )
    totals = totals.withColumnRenamed("site", "_site")
    return (
        found.join(totals, F.col("site").eqNullSafe(F.col("_site")))
        .filter(F.col("on") > F.col("pages") * ratio)
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_site_lines(pages: DataFrame, site: Column, ratio: float = 0.001, least: int = 3) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``, and ``n_removed``, their number.

    ``site`` names the site of a page; pages whose site is null form one site.
    Blank lines stay, and so do null texts.
    """
    lines = cut(
        boilerplate(pages.select(site.alias("site"), "text"), ratio, least).select(
            F.col("site").alias("_of"), F.col("lines").alias("_lines")
        )
    )
    if (lines.agg(F.sum(F.size("_lines"))).first()[0] or 0) <= MOST_SENT:
        lines = F.broadcast(lines)
    joined = pages.withColumn("_site", site).join(lines, F.col("_site").eqNullSafe(F.col("_of")), "left")
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains("_lines", F.xxhash64(F.trim(line))))
    cleaned = F.col("_lines").isNotNull() & F.col("text").isNotNull()
    return joined.select(
        *(c for c in pages.columns if c not in ("text", "n_removed")),
        F.when(cleaned, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        F.when(cleaned, F.size(parts) - F.size(kept)).otherwise(0).alias("n_removed"),
    )
