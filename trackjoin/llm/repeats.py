"""Removal of repeated text by sparse suffix buckets.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier.
Equal strings are equal prefixes of suffixes, and those are found by refining
buckets, as in bucket-pointer refinement: suffixes first share a bucket if they
share one byte; the bucket of twice that length follows from the buckets of a
suffix and of a later offset, and is used in turn for the next length.

Bucket identifiers are hashes, so tasks agree on them without talking. To sort
few suffixes, each string is filed under one of its own q-grams, the one with
the smallest identifier; neighbouring strings mostly pick the same one and
travel as one run. Runs that occur whole somewhere earlier are settled at once.
Only runs that share a q-gram but differ go into finer buckets, where their
strings are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.llm.common import stored

LENGTH = 100
GRAM = 32
_STRINGS = LENGTH - GRAM + 1
_HALF = _STRINGS // 2
_STRETCH = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_random = np.random.RandomState(11)
_BYTE = _random.randint(1, 2**62, 256).astype(np.uint64)
_ODD = _random.randint(1, 2**62, 8).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[7]
    return x ^ (x >> np.uint64(29))


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of each suffix by its first ``GRAM`` bytes."""
    bucket, length = _BYTE[data], 1
    for odd in _ODD[:5]:
        bucket = bucket[:-length] * odd + bucket[length:]
        bucket ^= bucket >> np.uint64(31)
        length *= 2
    return _mix(bucket)


def _strings(bucket: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bucket of the suffixes ``at`` by their first ``LENGTH`` bytes."""
    refined = _mix(bucket[at] * _ODD[0] + bucket[at + GRAM])
    refined = _mix(refined * _ODD[1] + bucket[at + 2 * GRAM])
    return _mix(refined * _ODD[2] + bucket[at + LENGTH - GRAM])


def _filed(bucket: np.ndarray) -> np.ndarray:
    """For each string, the place of its q-gram with the smallest identifier."""
    order = (bucket & ~_PLACE) | np.arange(len(bucket), dtype=np.uint64)
    width = 1
    while width * 2 <= _STRINGS:
        order, width = np.minimum(order[:-width], order[width:]), width * 2
    count = len(bucket) - _STRINGS + 1
    order = np.minimum(order[:count], order[_STRINGS - width : _STRINGS - width + count])
    return (order & _PLACE).astype(np.int64)


def runs(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings filed under one q-gram: its bucket, an identifier of the
    run's content, and the first and last string's start. Long texts come in parts."""
    for offset in range(0, max(0, len(data) - LENGTH + 1), _STRETCH):
        bucket = buckets(data[offset : offset + _STRETCH + LENGTH - 1])
        at = _filed(bucket)
        start = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        last = np.append(start[1:], len(at)) - 1
        content = _strings(bucket, start) * _ODD[3] + _strings(bucket, last) * _ODD[4]
        yield bucket[at[start]], _mix(content + (last - start).astype(np.uint64)), start + offset, last + offset


def _later(content: np.ndarray) -> np.ndarray:
    """True where an equal value stands before."""
    later = np.ones(len(content), bool)
    later[np.unique(content, return_index=True)[1]] = False
    return later


def _joined(row: np.ndarray, start: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring runs of the same row as one."""
    if not len(row):
        return row, start, last
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != last[:-1] + 1)))
    first = np.flatnonzero(new)
    return row[first], start[first], last[np.append(first[1:], len(row)) - 1]


_RUN = "key long, content long, doc_id long, row long, start long, last long"


def _file_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all documents; those that repeat within a batch come settled (no content)."""
    for batch in batches:
        ids, rows = batch.column(0), batch.column(1).to_numpy()
        order = np.lexsort((rows, ids.fill_null(2**63 - 1).to_numpy(), ids.is_null().to_numpy(False)))
        parts = []
        for i in order.tolist():
            text = batch.column(2)[i].as_py()
            for part in runs(np.frombuffer(text or b"", np.uint8)):
                parts.append((*part, np.full(len(part[0]), i)))
        if not parts:
            continue
        key, content, start, last, at = map(np.concatenate, zip(*parts))
        later = _later(content)
        new = ~later
        at_later, start_later, last_later = _joined(at[later], start[later], last[later])
        place = np.concatenate((at[new], at_later))
        settled = pa.nulls(len(at_later), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate((key[new].view(np.int64), start_later * 1_000_003 + rows[at_later]))),
                pa.concat_arrays([pa.array(content[new].view(np.int64)), settled]),
                ids.take(pa.array(place)),
                pa.array(rows[place]),
                pa.array(np.concatenate((start[new], start_later))),
                pa.array(np.concatenate((last[new], last_later))),
            ],
            ["key", "content", "doc_id", "row", "start", "last"],
        )


def _cut_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of unsettled runs, filed under a q-gram and what follows or precedes it.

    Strings that start near the q-gram hold the bytes after it, the others those
    before it, so each string has one finer bucket.
    """
    for batch in batches:
        out: list[tuple] = []
        for doc_id, row, text, open_runs in zip(*(c for c in batch.columns)):
            data = text.as_py()
            places = np.array([(r["start"], r["last"]) for r in open_runs.as_py()])
            for offset in np.unique(places[:, 0] // _STRETCH * _STRETCH).tolist():
                bucket = buckets(np.frombuffer(data, np.uint8)[offset : offset + _STRETCH + LENGTH - 1])
                order = (bucket & ~_PLACE) | np.arange(len(bucket), dtype=np.uint64)
                for start, last in (places[places[:, 0] // _STRETCH * _STRETCH == offset] - offset).tolist():
                    at = start + int(order[start : start + _STRINGS].argmin())
                    split = min(last + 1, max(start, at - _HALF))
                    for a, b, near in ((start, split, at - _HALF), (split, last + 1, at + _HALF)):
                        if a < b:
                            low, high = sorted((at, near))
                            key = int(bucket[low]) * 31 + int(bucket[high])
                            out.append(((key & (2**63 - 1)), doc_id.as_py(), row.as_py(), a + offset, data[a + offset : b + offset + LENGTH - 1]))
        if out:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["key", "doc_id", "row", "start", "data"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that stand earlier in their bucket; rows come sorted by bucket and place."""

    def repeated(part: pa.Table) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in (v.as_py() for v in part.column("data"))])
        bucket = buckets(np.frombuffer(b"".join(v.as_py() for v in part.column("data")), np.uint8))
        count = sizes - LENGTH + 1
        piece = np.repeat(np.arange(len(sizes)), count)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        later = _later(_strings(bucket, np.repeat(np.cumsum(sizes) - sizes, count) + inside))
        piece, start = piece[later], (part.column("start").to_numpy()[piece] + inside)[later]
        piece, start, last = _joined(piece, start, start)
        return pa.RecordBatch.from_arrays([pa.array(part.column("row").to_numpy()[piece]), pa.array(start), pa.array(last)], ["row", "start", "last"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        # The last bucket of a batch may go on in the next one.
        end = int(np.searchsorted(keys, keys[-1]))
        if held and end == 0 and held[-1].column(0)[-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        held.append(batch.slice(0, end))
        if sum(b.num_rows for b in held):
            yield repeated(pa.Table.from_batches(held))
        held = [batch.slice(end)]
    if held:
        yield repeated(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data, spans = text.as_py(), spans.as_py() or []
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, [s["start"] for s in spans], 1)
            np.add.at(edges, [s["last"] + LENGTH for s in spans], -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), len(data) - len(kept), begins, kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        if out:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*out), kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left, of every document.

    Bytes are UTF-8. Documents are in order of doc_id, null last, and rows that
    repeat an id in order of their place in ``documents``. A null text is empty.
    """
    # Numbered once and stored: a later read may split the table differently.
    texts = stored(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"),
        )
    )
    # With the filter, Spark sees that both joins below shuffle the same rows, and does it once.
    texts = texts.filter("row is not null")
    place = [F.col("doc_id").asc_nulls_last(), F.col("row"), F.col("start")]
    of_key, of_content = Window.partitionBy("key"), Window.partitionBy("key", "content").orderBy(*place)
    filed = (
        texts.mapInArrow(_file_runs, _RUN)
        .repartition("key")
        .withColumn("later", (F.row_number().over(of_content) > 1) | F.col("content").isNull())
        .withColumn("mixed", F.min("content").over(of_key) != F.max("content").over(of_key))
        .filter("later or mixed")
        .select("row", "start", "last", "later")
    )
    filed = stored(filed)
    span = F.collect_list(F.struct("start", "last")).alias("spans")
    open_runs = filed.filter("not later").groupBy("row").agg(span)
    order = [F.col("key"), *place]
    compared = (
        texts.join(open_runs, "row")
        .select("doc_id", "row", "data", "spans")
        .mapInArrow(_cut_open, "key long, doc_id long, row long, start long, data binary")
        .repartition("key")
        .sortWithinPartitions(*order)
        .mapInArrow(_compare, "row long, start long, last long")
    )
    spans = filed.filter("later").select("row", "start", "last").union(compared).groupBy("row").agg(span)
    return (
        texts.join(spans, "row", "left")
        .select("doc_id", "data", "spans")
        .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
