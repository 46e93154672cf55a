"""Whitening of vectors: uncorrelated components of unit variance.

Entries are counted in whole steps, so sums and covariance are exact however the
table is split. The covariance comes from Spark; its eigenvectors are found in
float32 and corrected by a few matrix products in higher precision (the refinement
of Ogita and Aishima), each of which doubles the number of right digits. Vectors of
nearly equal eigenvalues can't be told apart that way: they are corrected as a
group, and a small eigenproblem within the group separates them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackjoin.llm.common import stored

#: Entries larger than this many steps count as this many.
MOST_STEPS = 1 << 40


@dataclass(frozen=True)
class Whitening:
    """What a fit learns: ``mean`` is ``centre + rest / size``, all in steps."""

    size: int
    centre: np.ndarray
    rest: list[int]
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: Column) -> Column:
    """True for vectors with at least one entry, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def in_steps(vector: Column, steps: int) -> Column:
    """Every entry in whole steps of 1 / ``steps``, rounded down."""
    most = F.lit(float(MOST_STEPS))
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * steps, most), -most)))


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _totals(fit: DataFrame, sums: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """``sums`` of each batch of vectors, added up exactly by place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + sums(_matrix(batch.column(0))).astype(object)
        values = [str(v) for v in np.ravel(total)] if isinstance(total, np.ndarray) else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int64()), pa.array(values, pa.string())], ["at", "v"])

    parts = fit.mapInArrow(add, "at long, v string").groupBy("at")
    # As many rows as the covariance has entries, whatever the number of vectors.
    return {r["at"]: int(r["v"]) for r in parts.agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()}


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` without rounding; in floating point where that is exact."""
    if len(rows) * float(np.abs(rows).max()) ** 2 < 2**53:
        floats = rows.astype(np.float64)
        return (floats.T @ floats).astype(np.int64)
    return rows.astype(object).T @ rows.astype(object)


def _groups(values: np.ndarray, near: float) -> Iterator[np.ndarray]:
    """Places of values that lie in chains of steps of at most ``near``."""
    order = np.argsort(values)
    breaks = 1 + np.flatnonzero(np.diff(values[order]) > near)
    yield from (group for group in np.split(order, breaks) if len(group) > 1)


def eigenvectors(matrix: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Computed in the precision of ``matrix`` from a solution in float32.
    """
    scale = np.abs(matrix).max() or matrix.dtype.type(1)
    a, one = matrix / scale, np.eye(len(matrix), dtype=matrix.dtype)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(matrix.dtype)
    size, enough = np.linalg.norm(a.astype(float)), 2 * len(a) * np.finfo(matrix.dtype).eps
    for _ in range(rounds):
        skew, inner = one - x.T @ x, x.T @ a @ x
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        rest = inner - np.diag(np.diag(inner))
        if max(np.abs(skew).max(), np.abs(rest).max()) < enough:
            break
        error = np.linalg.norm(rest.astype(float)) + size * np.linalg.norm(skew.astype(float))
        gap = values - values[:, None]
        apart = np.abs(gap) > 2 * error
        x = x + x @ np.where(apart, (inner + values * skew) / np.where(apart, gap, 1), skew / 2)
        for group in _groups(values, 2 * error):
            part = x[:, group]
            small = part.T @ (a @ part - values[group].mean() * part)
            if np.abs(small - np.diag(np.diag(small))).max() > enough:
                small = (small + small.T) / (2 * np.abs(small).max())
                x[:, group] = part @ np.linalg.eigh(small.astype(np.float64))[1].astype(x.dtype)
    values = np.diag(x.T @ a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from the distinct ``steps`` of ``vectors``, each once; None without any.

    Vectors must have one length. Components without variance get no weights.
    """
    distinct = stored(vectors.select("steps").distinct())
    size = distinct.count()
    if not size:
        return None
    sums = _totals(distinct, lambda rows: rows.astype(object).sum(0) if np.abs(rows).max() > 2**30 else rows.sum(0))
    totals = [sums[i] for i in range(len(sums))]
    centre = np.array([(2 * s + size) // (2 * size) for s in totals], np.int64)
    rest = [s - size * int(c) for s, c in zip(totals, centre)]
    products = _totals(distinct, lambda rows: _products(rows - centre))
    # The centre is a whole number next to the mean; what it misses is taken off exactly.
    square = np.array([products[i] for i in range(len(products))], object).reshape(len(rest), -1) * size
    square = square - np.outer(np.array(rest, object), np.array(rest, object))
    covariance = square.astype(np.longdouble) / np.longdouble(size) / np.longdouble(size)
    values, x = eigenvectors(covariance)
    values, x = values[:components], x[:, :components]
    varies = values > max(values[0], 0) * len(covariance) * np.finfo(np.float64).eps
    weights = np.where(varies, x / np.sqrt(np.where(varies, values, 1)), np.nan).astype(np.float64)
    real = weights[:, varies].astype(np.longdouble)
    error = np.abs(real.T @ covariance @ real - np.eye(real.shape[1])).max() if varies.any() else 0.0
    trace = np.trace(covariance)
    explained = np.where(varies, values, 0) / (trace if trace > 0 else 1)
    return Whitening(size, centre, rest, weights, explained.astype(np.float64), float(error))


def whitened(steps: Column, model: Whitening) -> Column:
    """``values``: the components of a vector, null where nothing varies;
    ``deviation``: the exact sum of squares of ``size`` times its distance from the
    mean in each dimension, null where that exceeds a long."""

    @F.arrow_udf("deviation long, values array<double>")
    def project(rows: pa.Array) -> pa.Array:
        away = _matrix(rows) - model.centre if len(rows) else np.zeros((0, len(model.centre)), np.int64)
        rest = np.array(model.rest, object)
        most = model.size * (int(np.abs(away).max(initial=0)) + 1)
        if len(rest) * most**2 < 2**63:
            squares = ((away * model.size - rest.astype(np.int64)) ** 2).sum(1).tolist()
        else:
            squares = [s if s < 2**63 else None for s in ((away.astype(object) * model.size - rest) ** 2).sum(1)]
        values = (away - rest.astype(np.float64) / model.size) @ model.weights
        flat = values.ravel()
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(len(rows) + 1) * values.shape[1], pa.int32()), pa.array(flat, mask=np.isnan(flat))
        )
        return pa.StructArray.from_arrays([pa.array(squares, pa.int64()), lists], ["deviation", "values"])

    return project(steps)


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64) -> DataFrame:
    """Every vector's first ``components`` whitened components, strongest first.

    ``vectors`` has vec_id and vector. Returns vec_id, component (from 1), n (vectors
    learnt from), deviation, whitened, explained (share of the variance) and
    identity_error: how far the covariance of the components is from the identity.
    Equal vectors count once in the fit. Left out are vectors that are null, empty or
    hold null or non-finite entries, and those without the commonest length (the
    longer one of two as common). ``whitened`` is null for components without variance,
    or with so little beside the first that rounding hides it.
    """
    rows = vectors.filter(usable(F.col("vector"))).select("vec_id", in_steps(F.col("vector"), steps).alias("steps"))
    length = rows.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("steps") == (length["length"] if length else 0))
    model = fit(rows, components)
    if model is None:
        kinds = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        empty = [F.lit(None).cast(k.split()[1]).alias(k.split()[0]) for k in kinds.split(", ")]
        return rows.select("vec_id", *empty)
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (
        rows.select("vec_id", whitened(F.col("steps"), model).alias("_w"))
        .select("vec_id", "_w.deviation", F.posexplode("_w.values").alias("_at", "whitened"))
        .select(
            "vec_id",
            (F.col("_at") + 1).alias("component"),
            F.lit(model.size).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("_at")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
