"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in few bits are linked. Candidates share two of
``bits`` + 2 blocks of their bits, which any linked pair must. Each candidate's
Hamming distances to a fixed set of reference fingerprints are tabulated; a pair
whose distances to one reference differ by more than ``bits`` cannot be linked
and is discarded, and the pairs left are compared bit by bit. Only links that
connect something new inside a large group are kept, since groups, not pairs,
are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackjoin.llm.common import cut, join_same

REFERENCES = np.random.RandomState(7).randint(0, 2**32, (16, 2), dtype=np.uint64) @ np.array(
    [2**32, 1], dtype=np.uint64
)
#: Up to this size all pairs of a group of candidates are compared at once.
_SMALL = 64


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """Majority bits of the hashes of all word shingles, as a signed 64-bit number.

    A text with fewer words is one shingle; one without words (or null) gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    hashes = np.fromiter(
        (
            xxhash.xxh64_intdigest(joined[a:b], 42)
            for a, b in zip(starts.tolist(), ends[last:].tolist())
        ),
        np.uint64,
        len(words) - last,
    )
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 65536)):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py(), shingle) for x in texts], pa.int64())

    return simhash(text.cast("binary"))


def _masks(bits: int) -> list[int]:
    """Bit masks of each pair of blocks, as signed numbers."""
    edges = np.linspace(0, 64, bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    pairs = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in pairs]


def _distances(values: np.ndarray) -> np.ndarray:
    """The pivot table: one column of distances for each reference."""
    return np.bitwise_count(values[:, None] ^ REFERENCES).astype(np.int16)


def _linked(x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray, bits: int) -> np.ndarray:
    """Indices of the pairs that differ in at most ``bits`` bits."""
    left = np.flatnonzero((np.abs(dx - dy) <= bits).all(axis=-1))
    return left[np.bitwise_count(x[left] ^ y[left]) <= bits]


def spanning_links(values: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect each linked group among distinct ``values``."""
    table = _distances(values)
    order = np.argsort(table[:, 0], kind="stable")
    values, table = values[order], table[order]
    first, left, links = table[:, 0], np.arange(len(values)), []
    while len(left):
        open_, left = [left[0]], left[1:]
        while open_ and len(left):
            at = open_.pop()
            a, b = np.searchsorted(first[left], (first[at] - bits, first[at] + bits + 1))
            near = left[a:b]
            found = _linked(values[near], np.broadcast_to(values[at], near.shape), table[near], table[at], bits)
            if len(found):
                reached = near[found]
                links.append((np.full(len(reached), values[at]), values[reached]))
                left = np.delete(left, a + found)
                open_.extend(reached.tolist())
    return links


def _bucket_links(group: np.ndarray, values: np.ndarray, bits: int) -> pa.RecordBatch:
    """Links inside each group of candidates; ``group`` is sorted."""
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(starts, len(group)))
    links = []
    for a, n in zip(starts[sizes > _SMALL].tolist(), sizes[sizes > _SMALL].tolist()):
        links += spanning_links(values[a : a + n], bits)
    left_in_group = np.repeat(starts + sizes, sizes) - np.arange(len(group))
    rows = np.flatnonzero(np.repeat((sizes <= _SMALL) & (sizes > 1), sizes))
    table = _distances(values) if len(rows) else None
    for lag in range(1, _SMALL):
        rows = rows[left_in_group[rows] > lag]
        if not len(rows):
            break
        other = rows + lag
        found = _linked(values[rows], values[other], table[rows], table[other], bits)
        links.append((values[rows[found]], values[other[found]]))
    a, b = (np.concatenate([x[i] for x in links] or [np.empty(0, np.uint64)]) for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct ``fingerprints`` (one column, ``fingerprint``)
    that join all that are connected by steps of at most ``bits`` bits."""
    value = F.col("fingerprint")
    keys = [F.struct(F.lit(i).alias("table"), value.bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(_masks(bits))]
    candidates = (
        fingerprints.select(value, F.explode(F.array(*keys)).alias("key"))
        .select(F.xxhash64("key.table", "key.shared").alias("key"), value)
        .repartition("key")
        .sortWithinPartitions("key")
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last group of a batch may go on in the next one.
        group, values = [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            prints = batch.column(1).to_numpy().view(np.uint64)
            cut_at = int(np.searchsorted(keys, keys[-1])) if group == [] or keys[-1] != group[-1][-1] else None
            if cut_at is None:
                group.append(keys)
                values.append(prints)
                continue
            group.append(keys[:cut_at])
            values.append(prints[:cut_at])
            if sum(map(len, group)):
                yield _bucket_links(np.concatenate(group), np.concatenate(values), bits)
            group, values = [keys[cut_at:]], [prints[cut_at:]]
        if group:
            yield _bucket_links(np.concatenate(group), np.concatenate(values), bits)

    return candidates.mapInArrow(find, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) connected to each linked ``node``.

    Links turn into stars around the smallest node: each node passes its larger,
    then its smaller neighbours on to the smallest one it knows, until nothing
    changes.
    """
    edges = cut(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.select("a", "b").union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut(small.union(lowest).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    A component holds all documents that are connected by fingerprints at most
    ``bits`` bits apart; its id is its smallest doc_id. Documents without words
    share fingerprint 0. Null ids count as largest. Repeated rows stay.
    """
    found, groups = _grouped(documents, shingle, bits)
    return found.join(groups, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def _grouped(documents: DataFrame, shingle: int, bits: int) -> tuple[DataFrame, DataFrame]:
    found = cut(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "fingerprint")
    firsts = found.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = components(links(firsts.select("fingerprint"), bits))
    rooted = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return found, rooted.drop("first").join(lowest, "root").drop("root")


def keep_one(documents: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One document of each component: the one with the smallest doc_id.

    Returns the columns of ``documents``. Of rows that repeat both the id and
    the fingerprint, one stays.
    """
    _, groups = _grouped(documents, shingle, bits)
    kept = groups.select("first.doc_id", F.col("first.fingerprint").alias("_fingerprint")).distinct()
    marked = documents.withColumn("_fingerprint", fingerprint(F.col("text"), shingle))
    keys = ["doc_id", "_fingerprint"]
    repeat = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        join_same(marked, kept, keys, "left_semi")
        .withColumn("_repeat", repeat)
        .filter("_repeat = 1")
        .select(*documents.columns)
    )
