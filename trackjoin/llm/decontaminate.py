"""Benchmark decontamination: a BM25 index of test items, searched with every passage.

Documents are cut into overlapping passages, each long enough to hold any item
whole. Block-max WAND finds all items whose score for a passage reaches a share
of the score the item gives itself; those are leaks if the passage then holds
the item's question and answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
_BLOCK = 16
_SHINGLE = 5
#: Passages that are bounded at once, which limits the memory for very long texts.
_STRETCH = 128
_MARKS_TO_SPACES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
_LEAK = "array<struct<item_id:long,score:double,question:double,answer:double>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII marks between or around them don't count."""
    return (text or "").lower().encode().translate(_MARKS_TO_SPACES).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item's question and of its answer, its last sentence.

    An item of one sentence has the same words as both.
    """
    sentences = [w for s in re.split(r"(?<=[.!?])\s+", text) if (w := words_of(s))]
    return sum(sentences[:-1], []) or sentences[-1], sentences[-1]


def shingles(words: list[bytes], size: int = _SHINGLE) -> set[tuple[bytes, ...]]:
    """Runs of ``size`` words; of fewer words, all of them."""
    size = min(size, len(words)) or 1
    return set(zip(*(words[i:] for i in range(size))))


class ItemIndex:
    """Inverted index of items; scores are shares of an item's score for itself."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold
        self.items = [(i, *question_and_answer(t)) for i, t in items if words_of(t)]
        words = [w for _, t in items if (w := words_of(t))]
        self.longest = max(map(len, words), default=1)
        seen = Counter(w for item in words for w in set(item))
        mean = sum(map(len, words)) / max(1, len(words))
        lists: dict[bytes, list[tuple[int, float]]] = {}
        for at, item in enumerate(words):
            norm = K1 * (1 - B + B * len(item) / mean)
            scores = {
                w: np.log1p((len(words) - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                for w, n in Counter(item).items()
            }
            total = sum(scores.values())
            for w, s in scores.items():
                lists.setdefault(w, []).append((at, float(s / total)))
        self.lists = {
            w: (
                [at for at, _ in x],
                [s for _, s in x],
                [max(s for _, s in x[i : i + _BLOCK]) for i in range(0, len(x), _BLOCK)],
                max(s for _, s in x),
            )
            for w, x in lists.items()
        }
        # The commonest words together bring no item more than half way to the
        # threshold; the others must bring the rest.
        common, self.rare, lists_of_rare = np.zeros(len(words)), {}, []
        for w in sorted(self.lists, key=lambda w: (-seen[w], w)):
            at, scores = self.lists[w][:2]
            if (common[at] + scores <= threshold / 2).all():
                common[at] += scores
            else:
                self.rare[w] = len(lists_of_rare)
                lists_of_rare.append((at, scores))
        self.needed = threshold - common - 1e-9
        self.rare_sizes = np.array([len(at) for at, _ in lists_of_rare], np.int64)
        self.rare_starts = np.cumsum(self.rare_sizes) - self.rare_sizes
        self.rare_items = np.array([i for at, _ in lists_of_rare for i in at], np.int64)
        self.rare_scores = np.array([x for _, scores in lists_of_rare for x in scores])

    def search(self, words: set[bytes]) -> list[tuple[int, float]]:
        """All items that reach the threshold, by block-max WAND."""
        end, theta, found = len(self.items), self.threshold - 1e-9, []
        cursors = [[x[0][0], 0, *x] for w in words if (x := self.lists.get(w))]

        def seek(cursor: list, item: int) -> None:
            cursor[1] = bisect_left(cursor[2], item, cursor[1])
            cursor[0] = cursor[2][cursor[1]] if cursor[1] < len(cursor[2]) else end

        while True:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for n, c in enumerate(cursors):
                bound += c[5]
                if bound >= theta:
                    pivot = n
                    break
            if pivot is None or cursors[pivot][0] == end:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block_bound, skip = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for c in cursors[: pivot + 1]:
                at = bisect_left(c[2], item, c[1])
                if at < len(c[2]):
                    block = at // _BLOCK
                    block_bound += c[4][block]
                    skip = min(skip, c[2][min((block + 1) * _BLOCK, len(c[2])) - 1] + 1)
            if block_bound < theta:
                for c in cursors[: pivot + 1]:
                    seek(c, max(skip, item + 1))
            elif cursors[0][0] == item:
                here = cursors[: pivot + 1]
                score = sum(c[3][c[1]] for c in here)
                if score >= theta:
                    found.append((item, score))
                for c in here:
                    seek(c, item + 1)
            else:
                for c in cursors[:pivot]:
                    if c[0] < item:
                        seek(c, item)

    def passages(self, words: list[bytes]) -> Iterator[list[bytes]]:
        """The passages whose rarer words can bring some item to the threshold.

        Passages are two blocks of ``longest`` words; each starts at the second
        block of the one before.
        """
        size, n = self.longest, len(self.items)
        for first in range(0, max(1, len(words) - size), size * _STRETCH):
            # One block more than the stretch, for its last passage.
            stretch = words[first : first + size * (_STRETCH + 1)]
            word = np.fromiter(map(self.rare.get, stretch, repeat(-1)), np.int64, len(stretch))
            at = np.flatnonzero(word >= 0)
            if not len(at):
                continue
            word, blocks = word[at], -(-len(stretch) // size)
            sizes = self.rare_sizes[word]
            ends = np.cumsum(sizes)
            entry = np.arange(ends[-1]) + np.repeat(self.rare_starts[word] - ends + sizes, sizes)
            cell = np.repeat(at // size * n, sizes) + self.rare_items[entry]
            bounds = np.bincount(cell, self.rare_scores[entry], blocks * n).reshape(blocks, n)
            if blocks > 1:
                bounds = bounds[:-1] + bounds[1:]
            for block in np.flatnonzero((bounds >= self.needed).any(axis=1)).tolist():
                yield stretch[block * size : (block + 2) * size]

    def leaks(self, text: str | None, overlap: float) -> list[dict]:
        """The items that ``text`` holds, with their best passage's figures."""
        best: dict[int, dict] = {}
        for passage in self.passages(words_of(text)):
            held: dict[int, set] = {}
            for at, score in self.search(set(passage)):
                item, question, answer = self.items[at]
                shares = []
                for part in (question, answer):
                    size = min(_SHINGLE, len(part))
                    if size not in held:
                        held[size] = shingles(passage, size)
                    wanted = shingles(part)
                    shares.append(len(wanted & held[size]) / len(wanted))
                if min(shares) >= overlap and score > best.get(at, {"score": 0})["score"]:
                    best[at] = {"item_id": item, "score": score, "question": shares[0], "answer": shares[1]}
        return [best[at] for at in sorted(best)]


def _indexes(benchmark: DataFrame, threshold: float, most: int) -> Iterator[ItemIndex]:
    """Indexes of at most about ``most`` items each, so that none outgrows a worker."""
    items = benchmark.select("item_id", "text").distinct()
    parts = -(-items.count() // most)
    for part in range(parts):
        mine = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield ItemIndex([tuple(r) for r in mine.orderBy("item_id", "text").collect()], threshold)


def _leaks(index: ItemIndex, text: Column, overlap: float) -> Column:
    @F.arrow_udf(_LEAK)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question", "answer"))]))
        return pa.array([index.leaks(t.as_py(), overlap) for t in texts], kind)

    return find(text)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8, most_items: int = 20_000
) -> DataFrame:
    """doc_id and item_id of each test item held by a document.

    ``threshold`` is the share of its own BM25 score that an item needs,
    ``overlap`` the share of five-word shingles of question and of answer that
    must occur in one passage; both are returned with the score. Case, white space
    and marks don't count. Null or empty texts and items match nothing.
    """
    found = None
    for index in _indexes(benchmark, threshold, most_items):
        part = documents.select("doc_id", F.explode(_leaks(index, F.col("text"), overlap)).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.union(part)
    if found is None:
        return documents.select("doc_id", F.explode(F.lit(None).cast(_LEAK)).alias("leak")).select("doc_id", "leak.*")
    return found


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8, most_items: int = 20_000
) -> DataFrame:
    """``documents`` without those that hold a test item, as ``find_leaks`` finds them."""
    for index in _indexes(benchmark, threshold, most_items):
        documents = documents.filter(F.size(_leaks(index, F.col("text"), overlap)) == 0)
    return documents
