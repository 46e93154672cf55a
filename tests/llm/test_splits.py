"""Results must not depend on how Spark splits a stored table, which may change between two reads."""

import math
from collections import Counter

import pytest

from tests.llm.rows import documents, odd_rows, words
from trackjoin.llm import class_ngrams, repeats


@pytest.fixture(scope="module")
def stored_rows(spark, tmp_path_factory):
    rows = [*odd_rows(), *((50 + i, words(i % 9, 80 + i) + f" end{i}", "a") for i in range(60))]
    path = str(tmp_path_factory.mktemp("splits") / "documents")
    documents(spark, rows).repartition(12).write.parquet(path)
    return path


@pytest.fixture
def splits(spark):
    name = "spark.sql.files.minPartitionNum"

    def use(count):
        spark.conf.set(name, str(count))

    yield use
    spark.conf.unset(name)


def test_repeated_text(spark, stored_rows, splits):
    found = []
    for before, after in ((1, 12), (12, 1), (5, 5)):
        splits(before)
        result = repeats.remove_repeats(spark.read.parquet(stored_rows))
        splits(after)
        found.append(Counter((r[1], r[2], r[3], bytes(r[4])) for r in result.collect()))
    assert found[0] == found[1] == found[2] and sum(n for row, n in found[0].items() if row[1]) > 10


def test_language_model(spark, stored_rows, splits, monkeypatch):
    monkeypatch.setattr(class_ngrams, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(class_ngrams, "_MOST_WORDS", 10)
    found = []
    for before, after in ((1, 12), (12, 1)):
        splits(before)
        result = class_ngrams.score(spark.read.parquet(stored_rows), classes=5, frequent=12)
        splits(after)
        found.append(Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in result.collect()))
    assert found[0] == found[1]


def test_scores_equal_a_direct_computation(spark):
    """Given the classes, every figure follows from plain counts."""
    rows = [*odd_rows(), *((50 + i, words(i % 9, 40 + i), "a") for i in range(40))]
    table = documents(spark, rows)
    classes = 4
    found = {(r["doc_id"], r["n_tokens"]): r for r in class_ngrams.score(table, classes, frequent=30).collect()}
    training = {r["doc_id"] for r in table.filter(~class_ngrams.held_out(table.doc_id)).select("doc_id").collect()}
    texts = [class_ngrams.tokens((t or "").encode()) for i, t, _ in rows if i in training]
    learnt = class_ngrams.learn(table.filter(~class_ngrams.held_out(table.doc_id)).selectExpr("cast(text as binary) text"), classes, 30)
    kind = {r["word"]: r["class"] for r in learnt.collect()}
    of = lambda w: kind.get(int(class_ngrams._hashes([w])[0]), classes)
    count = Counter(w for t in texts for w in t)
    total, distinct = sum(count.values()), len(count)
    sizes = Counter()
    for w, n in count.items():
        sizes[of(w)] += n
    once, twice = sizes[classes], sum(n == 2 for n in count.values())
    new = (once + 1) / (once + 2 * twice + 2)
    moves = Counter(pair for t in texts for pair in zip([0, *map(of, t)], map(of, t)))
    follow = lambda a, b: (moves[a, b] + 0.1) / (sum(n for (x, _), n in moves.items() if x == a) + 0.1 * (classes + 1))
    for doc_id, text, _ in rows:
        t = class_ngrams.tokens((text or "").encode())
        row = found[doc_id, len(t)]
        assert row["n_known"] == sum(w in count for w in t) and row["train_tokens"] == total
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in t)
        assert row["base_score"] == pytest.approx(base)
        score, last = 0.0, 0
        for w in t:
            emitted = (count[w] / sizes[of(w)] * (1 - new if of(w) == classes else 1)) if w in count else new
            score += math.log10(follow(last, of(w)) * emitted)
            last = of(w)
        assert row["score"] == pytest.approx(score)
