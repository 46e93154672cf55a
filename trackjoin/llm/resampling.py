"""Drawing documents whose words resemble a target text.

Words and runs of words are hashed into buckets. A bucket gains where the target
uses it more than the corpus does, a document weighs the mean gain of its
features, and repeatable random noise on the weights turns the highest scores into
a draw without replacement: likely documents come first, others still have a chance.

Texts are taken apart by Arrow kernels. Every distinct word of a batch is hashed
once; runs of words are pairs of numbers until their distinct ones are hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.llm.common import stored

#: What separates words: ASCII other than digits and letters (in lower case).
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text that are taken apart at a time; a longer text is taken apart on its own.
BATCH_BYTES = 16 << 20


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` by dictionary, and where each text's words start, with the end."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BREAKS)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled), owner.filter(filled).to_numpy()
    return words.dictionary_encode(), np.searchsorted(owner, np.arange(len(texts) + 1))


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of each run, and where each text's runs start."""
    words, starts = _words(texts)
    spelt = [w.encode() for w in words.dictionary.to_pylist()]
    word = words.indices.to_numpy().astype(np.int64)
    sums = np.fromiter(map(zlib.crc32, spelt), np.int64, len(spelt))
    run, room = word, np.repeat(starts[1:], np.diff(starts)) - np.arange(len(word))
    at = np.arange(len(word))
    yield (sums % buckets)[run], starts
    for length in range(2, longest + 1):
        # A run goes on by one word; distinct pairs of (shorter run, word) are hashed once.
        fits = room[at] >= length
        run, at = run[fits], at[fits]
        pairs, run = np.unique(run * len(spelt) + word[at + length - 1], return_inverse=True)
        heads, tails = np.divmod(pairs, max(len(spelt), 1))
        sums = np.fromiter((zlib.crc32(b" " + spelt[t], int(sums[h])) for h, t in zip(heads, tails)), np.int64, len(pairs))
        yield (sums % buckets)[run], np.searchsorted(at, starts)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(a, b - a)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                for bucket, _ in _features(part, longest, buckets):
                    held += np.bincount(bucket, minlength=buckets)
        filled = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(held[filled])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, one added to every count."""
    size = float(len(corpus))
    more = (target + 1.0) * (corpus.sum() + size)
    return np.floor(1000 * np.log(more / ((corpus + 1.0) * (target.sum() + size)))).astype(np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int) -> Column:
    """n_words, n_features and weight (the mean gain, rounded down; 0 without features) of a text."""
    kind = pa.struct([(name, pa.int64()) for name in ("n_words", "n_features", "weight")])

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weights(texts: pa.Array) -> pa.Array:
        out = []
        for part in _slices(texts):
            words, features, total = None, np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
            for bucket, starts in _features(part, longest, len(gains)):
                words = np.diff(starts) if words is None else words
                features += np.diff(starts)
                total += np.diff(np.concatenate(([0], np.cumsum(gains[bucket])))[starts])
            columns = [words, features, total // np.maximum(features, 1)]
            out.append(pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind)))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    return weights(text.cast("string"))


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depend on ``seed`` and ``doc_id`` alone (a null id is one like any other)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    part = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((part + 0.5) / F.lit(float(2**32)))))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, as the ``target`` texts would have them.

    One row per document: doc_id, n_words, n_features, weight, score and rank, from
    1 for the highest score; ties go to the smaller doc_id. Documents that are not
    drawn have no rank. Null and empty texts have weight 0 and are drawn only if
    ``least_words`` is 0. Repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = documents.select("doc_id", weigh(F.col("text"), gains, longest).alias("_w")).select(
        "doc_id", "_w.*", (F.col("_w.weight") + noise(F.col("doc_id"), seed)).alias("score")
    )
    scored = stored(scored)
    return rank_highest(scored, F.col("n_words") >= least_words, percent)


def rank_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` with the rank of the ``percent`` highest scores among ``eligible`` rows.

    ``score`` is a whole number of limited range, so counting rows per score tells
    where each score's ranks start. Rows of one score are numbered by doc_id.
    """
    columns = scored.columns
    counts = {r["score"]: r["count"] for r in scored.filter(eligible).groupBy("score").count().collect()}
    draws, starts, before = sum(counts.values()) * percent // 100, [], 0
    for score in sorted(counts, reverse=True):
        if before >= draws:
            break
        starts.append((score, before))
        before += counts[score]
    least = starts[-1][0] if starts else None
    if least is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    high = eligible & (F.col("score") >= least)
    first = scored.sparkSession.createDataFrame(starts, "score long, before long")
    # Equal rows can swap their ranks, so they travel as one.
    groups = scored.filter(high).groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows")).join(first, "score")
    inside = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), *columns)
    start = F.coalesce(F.sum("_rows").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("before") + 1
    drawn = groups.withColumn("_start", start).select(
        *columns, F.explode(F.sequence("_start", F.col("_start") + F.col("_rows") - 1)).alias("rank")
    )
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    rest = scored.filter(~F.coalesce(high, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest)
