import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.rows import documents, odd_rows, words
from trackjoin.llm import jobs, resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def directly(rows, target, percent, longest, buckets, least, seed):
    """doc_id, n_words, n_features, weight, score and rank of every (doc_id, text), one at a time."""

    def features(text):
        found = WORD.findall((text or "").encode().lower())
        runs = [b" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(run) % buckets for run in runs]

    corpus = Counter(b for _, text in rows for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    all_c, all_w = sum(corpus.values()), sum(wanted.values())
    out = []
    for doc_id, text in rows:
        count, found = features(text)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (all_c + buckets) / ((corpus[b] + 1) * (all_w + buckets))))
            for b in found
        ]
        weight = sum(gains) // len(gains) if gains else 0
        name = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, count, len(found), weight, score, None])
    fit = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fit[: percent * len(fit) // 100]):
        row[5] = rank + 1
    return Counter(map(tuple, out))


@pytest.mark.parametrize("longest, percent, least", [(1, 50, 20), (3, 35, 2), (2, 100, 0), (2, 0, 1)])
def test_equals_a_direct_computation(spark, longest, percent, least):
    rows = [*odd_rows(), *((20 + i, words(i, 12 + i % 20) + "! Łódź 東京-x", "a") for i in range(80))]
    target = [words(3, 400), "Łódź x", None, ""]
    found = resampling.resample(
        documents(spark, rows), documents(spark, [(i, t, "b") for i, t in enumerate(target)]),
        percent=percent, longest=longest, buckets=500, least_words=least, seed=7,
    )
    want = directly([r[:2] for r in rows], target, percent, longest, 500, least, 7)
    assert Counter(map(tuple, found.collect())) == want


def test_long_texts_are_taken_apart_in_batches(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(resampling, "BATCH_BYTES", 50)
    parts = list(resampling._slices(pa.array([None, "a" * 30, "b" * 200, "", "c"])))
    assert len(parts) > 1 and [t for p in parts for t in p.to_pylist()] == [None, "a" * 30, "b" * 200, "", "c"]


def test_empty_tables(spark):
    none, some = documents(spark, []), documents(spark, odd_rows())
    assert resampling.resample(none, some).collect() == []
    assert resampling.resample(some, none).count() == len(odd_rows())


def test_job(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("text").collect()]
    want = Counter(r[:1] + r[2:] for r in directly(rows, target, 10, 1, 10_000, 20, 2024).elements())
    assert Counter(map(tuple, jobs.draw_like_benchmark(spark, sf001).collect())) == want
