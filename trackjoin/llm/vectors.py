"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised on its own, so k centroids per half make k*k
cells. A query walks through pairs of centroids by their summed distance, with a
heap, until their cells hold enough vectors; those are ranked exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one cell, or queries of one cell, that are compared in one task.
BLOCK = 2000


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: finite, without nulls, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    return np.array(list(vectors), dtype=np.float64).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids; the first ones are spread evenly over ``points``."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


class MultiIndex:
    """Two codebooks and the number of vectors in each cell."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = sample.shape[1] // 2
        unit = _unit(sample)
        self.books = [_centroids(x, centroids) for x in (unit[:, : self.half], unit[:, self.half :])]
        self.sizes: dict[int, int] = {}

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = _unit(rows)
        return _squares(unit[:, : self.half], self.books[0]), _squares(unit[:, self.half :], self.books[1])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.distances(rows)
        return a.argmin(1) * len(self.books[1]) + b.argmin(1)

    def walk(self, a: np.ndarray, b: np.ndarray, enough: int) -> list[int]:
        """Filled cells, nearest first, until they hold ``enough`` vectors."""
        by_a, by_b, found, held = np.argsort(a, kind="stable"), np.argsort(b, kind="stable"), [], 0
        heap, width = [(a[by_a[0]] + b[by_b[0]], 0, 0)], len(by_b)
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(by_a[i]) * width + int(by_b[j])
            if size := self.sizes.get(cell):
                found.append(cell)
                held += size
            # Each pair is reached once: down its column, or right along the top row.
            if i + 1 < len(by_a):
                heapq.heappush(heap, (a[by_a[i + 1]] + b[by_b[j]], i + 1, j))
            if i == 0 and j + 1 < width:
                heapq.heappush(heap, (a[by_a[0]] + b[by_b[j + 1]], 0, j + 1))
        return found


def _best(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest ``rows`` of each query, itself left out and each id once."""
    out = []
    if len(queries) and len(rows):
        a, b = _matrix(queries["vector"]), _matrix(rows["vector"])
        a_norm, b_norm = np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1))
        ids = rows["vec_id"].to_numpy()
        repeated = len(np.unique(ids)) < len(ids)
        rough = (a @ b.T) / a_norm[:, None] / b_norm
        for i, query in enumerate(queries["query_id"].to_numpy()):
            others = np.flatnonzero(ids != query)
            if len(others) > count and not repeated:
                near = rough[i, others]
                others = others[near >= np.partition(near, -count)[-count] - 1e-9]
            # Summed row by row, so that equal vectors get equal scores.
            score = (b[others] * a[i]).sum(1) / (a_norm[i] * b_norm[others])
            first = np.lexsort((ids[others], -score))
            if repeated:
                first = first[np.sort(np.unique(ids[others[first]], return_index=True)[1])]
            first = first[:count]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[others[first]], "score": score[first]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(
    vectors: DataFrame,
    is_query: Column,
    count: int = 5,
    centroids: int = 16,
    share: float = 0.7,
    sample: int = 20_000,
) -> DataFrame:
    """The ``count`` nearest vectors, by cosine, of each query.

    ``vectors`` has vec_id and vector, all of one length; ``is_query`` selects
    the queries. Returns query_id, rank from 1, vec_id, score; ties go to the
    smaller vec_id. Rows of one vec_id count as one vector, or, if their vectors
    differ, by the pair that is nearest. Vectors without direction take no part. The index learns
    from ``sample`` vectors and holds all; a query looks at cells with at least
    ``share`` of them. Large cells and crowds of queries are cut into blocks.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    learnt = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()["vector"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(learnt):
        return vectors.sparkSession.createDataFrame([], schema)
    index = MultiIndex(_matrix(learnt), centroids)

    @F.arrow_udf("int")
    def cell(x: pa.Array) -> pa.Array:
        return pa.array(index.cells(_matrix(x.to_pylist())), pa.int32())

    placed = rows.select("vec_id", "vector", cell("vector").alias("cell"))
    # One count per cell: at most centroids squared.
    index.sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    enough = max(int(share * sum(index.sizes.values())), 50 * count)

    @F.arrow_udf("array<int>")
    def walk(x: pa.Array) -> pa.Array:
        a, b = index.distances(_matrix(x.to_pylist()))
        return pa.array([index.walk(i, j, enough) for i, j in zip(a, b)], pa.list_(pa.int32()))

    queries = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    crowds = max(1, -(-queries.count() // BLOCK))
    blocks = F.element_at(
        F.create_map(*(F.lit(x) for c, n in index.sizes.items() for x in (c, -(-n // BLOCK)))), F.col("cell")
    )
    asked = (
        queries.withColumn("crowd", F.pmod(F.xxhash64("query_id"), F.lit(crowds)))
        .withColumn("cell", F.explode(walk("vector")))
        .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    held = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")).withColumn(
        "crowd", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(crowds - 1).cast("long")))
    )
    keys = ["cell", "block", "crowd"]
    best = (
        asked.groupBy(*keys)
        .cogroup(held.groupBy(*keys))
        .applyInPandas(lambda q, r: _best(q, r, count), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
