"""Language-model scores from Brown class-based n-grams.

Exchange clustering puts words into classes so that classes predict each other
well. The probability of a word is that of its class after the class of the word
before it, times that of the word within its class.

The commonest words are exchanged one by one, each against all others of them.
Every other word that occurs more than once takes part in rounds in which all
words move at once to the class they gain most in, given the frequent words that
they follow. Words seen once form one class with words never seen, so what follows
a class tells how likely something new is there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackjoin.llm.common import stored

#: No word holds white space, so this cannot be one.
END = b"\n"
#: Words that a task counts in memory before it passes them on or drops the rarest.
_MOST_WORDS = 200_000
#: Bytes of text that are scored together.
_BLOCK_BYTES = 16 << 20


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z in lower case, then one end."""
    return [*(text or b"").lower().split(), END]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(pairs: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """Classes of words from ``pairs``, how often word j follows word i.

    Word 0, the end of a text, stays alone in class 0. The others enter in their
    order and then move, one by one, to the class that makes the pairs of
    classes most likely, until none moves or ``rounds`` are over.
    """
    of = np.full(len(pairs), -1)
    of[0] = 0
    of[1:classes] = np.arange(1, min(classes, len(pairs)))
    member = np.zeros((len(pairs), classes))
    member[np.flatnonzero(of >= 0), of[of >= 0]] = 1
    between = member.T @ pairs @ member
    for _ in range(rounds + 1):
        moved = 0
        for w in range(1, len(pairs)):
            own = pairs[w, w]
            old = of[w]
            member[w] = 0
            after, before = pairs[w] @ member, pairs[:, w] @ member
            if old >= 0:
                between[old] -= after
                between[:, old] -= before
                between[old, old] -= own
            same = np.diag(between)
            row = _x_log_x(between + after) - _x_log_x(between)
            column = _x_log_x(between + before[:, None]) - _x_log_x(between)
            gain = row.sum(1) - np.diag(row) + column.sum(0) - np.diag(column)
            gain += _x_log_x(same + after + before + own) - _x_log_x(same)
            for total, more in ((between.sum(1), after.sum() + own), (between.sum(0), before.sum() + own)):
                gain -= _x_log_x(total + more) - _x_log_x(total)
            gain[0] = -np.inf
            new = int(gain.argmax())
            of[w], member[w, new] = new, 1
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            moved += new != old
        if not moved:
            break
    return of


def _texts(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[list[bytes]]:
    for batch in batches:
        for text in batch.column(column):
            yield tokens(text.as_py())


def _counted(texts: DataFrame, wanted: set[bytes]) -> Counter[bytes]:
    """How often each of the ``wanted`` words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for words in _texts(batches):
            found.update(filter(wanted.__contains__, words))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    rows = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return Counter({bytes(r["word"]): r["n"] for r in rows})


def _frequent(texts: DataFrame, most: int) -> list[bytes]:
    """END and then the ``most`` commonest words, however the texts are split.

    Every task lists its commonest words and tells how often any other word can
    occur there. Listed words are then counted exactly. Should an unlisted word
    still be able to be among the commonest, the lists grow.
    """

    def listed(length: int) -> DataFrame:
        room = max(length, _MOST_WORDS)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[bytes] = Counter()
            missed = 0
            for words in _texts(batches):
                found.update(words)
                if len(found) > room * 4:
                    top = found.most_common(room + 1)
                    missed += top.pop()[1]
                    found = Counter(dict(top))
            top = found.most_common(length + 1)
            missed += top.pop()[1] if len(top) > length else 0
            words, counts = [None, *(w for w, _ in top)], [missed, *(n for _, n in top)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])

        return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))

    length = 4 * most
    while True:
        lists = stored(listed(length))
        missed = lists.filter("word is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        named = lists.filter("word is not null")
        least = named.orderBy(F.desc("n")).limit(most).agg(F.coalesce(F.min("n"), F.lit(0))).first()[0]
        wanted = {bytes(r["word"]) for r in named.filter(F.col("n") + missed >= least).select("word").collect()}
        top = sorted(_counted(texts, wanted).items(), key=lambda x: (-x[1], x[0]))[:most]
        if not missed or (len(top) == most and top[-1][1] > missed):
            return [END, *(w for w, _ in top if w != END)]
        length *= 4


def _pairs(texts: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """How often each frequent word follows each other one."""
    place, size = {w: i for i, w in enumerate(frequent)}, len(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size * size, np.int64)
        for words in _texts(batches):
            at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
            before = np.concatenate(([0], at[:-1]))
            both = (at >= 0) & (before >= 0)
            np.add.at(found, before[both] * size + at[both], 1)
        pair = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(found[pair])], ["pair", "n"])

    # At most the square of the number of frequent words.
    rows = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
    return pairs.reshape(size, size)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _gains(between: np.ndarray) -> np.ndarray:
    """What an occurrence after class b (row) gains in class c, from how often c follows b."""
    smooth = between + 0.1
    gains = np.log(smooth / smooth.sum(0))
    gains[:, 0] = -np.inf
    return gains


def vocabulary(
    texts: DataFrame, frequent: list[bytes], classes: np.ndarray, between: np.ndarray, rounds: int = 4
) -> DataFrame:
    """``word`` (its hash), ``n`` and ``class`` of every word in ``texts``.

    ``classes`` are those of the ``frequent`` words, and ``between`` tells how often
    they follow each other. The other words move at most ``rounds`` times.
    """
    count, place = len(between), {w: i for i, w in enumerate(frequent)}
    known = dict(zip(_hashes(frequent).tolist(), classes.tolist()))
    rare = count

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[bytes, int] = {}
        parts: list[np.ndarray] = []

        def found() -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(_hashes(list(ids))[pair // count]), pa.array((pair % count).astype(np.int32)), pa.array(n)], ["word", "after", "n"]
            )

        size = 0
        for words in _texts(batches):
            at = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
            frequent_at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
            # The class of the last frequent word before each word.
            last = np.maximum.accumulate(np.where(frequent_at >= 0, np.arange(1, len(words) + 1), 0))
            last = np.concatenate(([0], last[:-1]))
            after = np.where(last > 0, classes[frequent_at[last - 1]], 0)
            parts.append(at * count + after)
            size += len(at)
            if len(ids) > _MOST_WORDS or size > 5_000_000:
                yield found()
                ids.clear()
                parts.clear()
                size = 0
        if parts:
            yield found()

    # Tasks have counted their own words, so even the commonest has few rows.
    places = stored(
        texts.mapInArrow(contexts, "word long, after int, n long")
        .repartition("word")
        .groupBy("word", "after")
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("after", "n")).alias("places"))
    )

    def moved(gains: np.ndarray) -> DataFrame:
        @F.arrow_udf("int")
        def best(word: pa.Array, after: pa.Array, times: pa.Array) -> pa.Array:
            starts = after.offsets.to_numpy()[:-1] - after.offsets[0].as_py()
            score = gains[after.flatten().to_numpy()] * times.flatten().to_numpy()[:, None]
            chosen = np.add.reduceat(score, starts).argmax(1) if len(starts) else np.zeros(0, int)
            fixed = [known.get(w) for w in word.to_pylist()]
            return pa.array([c if f is None else f for c, f in zip(chosen.tolist(), fixed)], pa.int32())

        return places.filter("n > 1").withColumn("class", best("word", "places.after", "places.n"))

    for _ in range(rounds - 1):
        now = np.zeros_like(between)
        pairs = moved(_gains(between)).select("class", F.explode("places").alias("p")).groupBy("p.after", "class")
        for after, kind, n in pairs.agg(F.sum("p.n")).collect():
            now[after, kind] = n
        if (now == between).all():
            break
        between = now
    # A frequent word keeps its class even if it occurs once.
    single = F.lit(rare)
    if frequent:
        kept = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
        single = F.coalesce(F.try_element_at(kept, F.col("word")), single)
    once = places.filter("n = 1").select("word", "n", single.cast("int").alias("class"))
    return stored(moved(_gains(between)).select("word", "n", "class").union(once))


def _in_blocks(documents: DataFrame) -> DataFrame:
    """``documents`` stored with the number of their ``block``, about ``_BLOCK_BYTES`` of text."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = size + np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
            size = int(ends[-1]) if len(ends) else size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + ends // _BLOCK_BYTES)], [*batch.schema.names, "block"])

    return stored(documents.mapInArrow(number, "doc_id long, held_out boolean, text binary, block long"))


def _scored(documents: DataFrame, words: DataFrame, classes: int, base: tuple[int, int]) -> DataFrame:
    """Counts, base score and emission score of each document, and its class pairs.

    A block of documents asks for the words it holds, and meets their entries
    again; so no task needs the whole vocabulary.
    """
    total, distinct = base

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        block = None

        def entries() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block] * len(seen), pa.int64()), pa.array(_hashes(list(seen)))], ["block", "word"])

        for batch in batches:
            for of, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if of != block:
                    if seen:
                        yield entries()
                    seen, block = set(), of
                seen.update(tokens(text.as_py()))
        if seen:
            yield entries()

    # A block read in two parts may ask twice, which does no harm.
    entries = documents.select("block", "text").mapInArrow(ask, "block long, word long").join(words, "word")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        hashes, n, kind, emit = (known.column(c).to_numpy() for c in ("word", "n", "class", "emit"))
        order = np.argsort(hashes)
        # One entry more, for words that were never seen.
        hashes = hashes[order]
        n, kind, emit = np.append(n[order], 0), np.append(kind[order], classes), np.append(emit[order], unseen)
        ids: dict[bytes, int] = {}
        docs = []
        for text in texts.column("text"):
            words = tokens(text.as_py())
            docs.append(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int32, len(words)))
        wanted = _hashes(list(ids))
        entry = np.minimum(np.searchsorted(hashes, wanted), max(len(hashes) - 1, 0))
        entry = np.where(hashes[entry] == wanted, entry, len(hashes)) if len(hashes) else np.zeros(len(wanted), int)
        n, kind, emit = n[entry], kind[entry].astype(np.int64), emit[entry]
        base_log = np.log10((n + 1) / (total + distinct + 1))
        rows = []
        for at in docs:
            c = kind[at]
            pair, times = np.unique(np.concatenate(([0], c[:-1])) * (classes + 1) + c, return_counts=True)
            rows.append((len(at), int((n[at] > 0).sum()), float(base_log[at].sum()), float(emit[at].sum()), pair, times))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int32()), pa.list_(pa.int32())))]
        return pa.table([texts.column("doc_id"), texts.column("held_out"), *columns], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "emitted", "pairs", "times"]
    # Words seen once and new words share a class, in the proportion in which
    # words seen once and twice turn up again.
    sums = {r["class"]: r["n"] for r in words.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    once = sums.get(classes, 0)
    twice = words.filter("n = 2").count()
    new = (once + 1) / (once + 2 * twice + 2)
    unseen = float(np.log10(new))
    in_class = F.element_at(F.create_map(*(F.lit(x) for c, s in sums.items() for x in (c, float(s)))), F.col("class"))
    emit = F.log10(F.col("n") / in_class) + F.when(F.col("class") == classes, float(np.log10(1 - new))).otherwise(0.0)
    entries = entries.withColumn("emit", emit)
    return stored(
        documents.groupBy("block")
        .cogroup(entries.groupBy("block"))
        .applyInArrow(
            score,
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, emitted double,"
            " pairs array<int>, times array<int>",
        )
    )


def learn(texts: DataFrame, classes: int, frequent: int) -> DataFrame:
    """The ``vocabulary`` of ``texts``; class number ``classes`` holds words seen once."""
    top = _frequent(texts, frequent)
    pairs = _pairs(texts, top)
    of = exchange(pairs, classes)
    member = np.eye(classes)[of]
    return vocabulary(texts, top, of, member.T @ pairs @ member)


def score(documents: DataFrame, classes: int = 16, frequent: int = 1000) -> DataFrame:
    """Log10 probability of every document under a model of those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by
    add-one word frequencies) and score (by class n-grams). A null text is an
    empty one: a single end.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    documents = _in_blocks(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), text.alias("text")))
    words = learn(documents.filter("not held_out").select("text"), classes, frequent)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scored = _scored(documents, words, classes, (total, distinct))

    followed = np.full((classes + 1) ** 2, 0.1)
    counted = (
        scored.filter("not held_out")
        .select(F.explode(F.arrays_zip("pairs", "times")).alias("x"))
        .groupBy("x.pairs")
        .agg(F.sum("x.times").alias("n"))
        .collect()
    )
    for pair, n in counted:
        followed[pair] += n
    followed = followed.reshape(classes + 1, -1)
    log = F.array(*(F.lit(float(x)) for x in np.log10(followed / followed.sum(1, keepdims=True)).ravel()))
    moves = F.zip_with("pairs", "times", lambda pair, n: F.get(log, pair) * n)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("emitted") + F.aggregate(moves, F.lit(0.0), lambda a, b: a + b)).alias("score"),
    )
