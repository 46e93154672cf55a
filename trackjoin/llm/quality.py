"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded; gated attention,
learnt from document labels alone, weighs the passages; and a linear layer
scores the weighted representation. Passages are described by how their bytes
follow one another by kind and by how often words repeat, never by which words
they hold, so a model carries over to words and languages it has not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE = 512
_LAGS = (1, 2, 3, 4, 5, 6)
_KINDS = 14
FEATURES = _KINDS * _KINDS + len(_LAGS) + 2


def _kind_table() -> np.ndarray:
    kinds = np.full(256, 13, np.int64)
    kinds[[ord(c) for c in "#$%&*@^~=+<>/\\_{}[]"]] = 12
    for at, marks in enumerate((" \t\r\v\f", "\n", ".", ",", "!", "?", "|", "'\"()-:;")):
        kinds[[ord(c) for c in marks]] = at
    kinds[48:58], kinds[65:91], kinds[97:123], kinds[128:] = 8, 9, 10, 11
    return kinds


_KIND = _kind_table()


def encode(text: bytes | None, block: int = 512 * PASSAGE) -> np.ndarray:
    """One row of features per passage of ``PASSAGE`` bytes; the last may be shorter.

    Bytes are read in blocks of whole passages, so that a very long text needs only
    a few times its own size in memory. ``block`` does not change the features.
    """
    data = np.frombuffer(text or b" ", np.uint8)
    passages = -(-len(data) // PASSAGE)
    out = np.zeros((passages, FEATURES), np.float32)
    sizes = np.minimum(len(data) - PASSAGE * np.arange(passages), PASSAGE)
    words, of = [], []
    last_kind, open_for = 0, 0
    for begin in range(0, len(data), block):
        part = data[begin : begin + block]
        kind = _KIND[part]
        before = np.concatenate(([last_kind], kind[:-1]))
        at = np.arange(len(part)) // PASSAGE
        here = slice(begin // PASSAGE, begin // PASSAGE + at[-1] + 1)
        # The first byte of a text follows no other.
        follows = (at * _KINDS**2 + before * _KINDS + kind)[0 if begin else 1 :]
        counts = np.bincount(follows, minlength=(at[-1] + 1) * _KINDS**2).reshape(-1, _KINDS**2)
        out[here, : _KINDS**2] = np.sqrt(counts / sizes[here, None])

        begins = (kind > 1) & (before <= 1)
        starts = np.flatnonzero(begins)
        place = np.arange(len(part)) - np.concatenate(([-open_for], starts))[np.cumsum(begins)]
        # Equal words have equal sums, which is all that repetition needs.
        letters = np.where(kind > 1, (part.astype(np.int64) + 7) * (place * place + 31 * place + 1009), 0)
        if words:
            words[-1][-1] += letters[: starts[0] if len(starts) else None].sum()
        if len(starts):
            words.append(np.add.reduceat(letters, starts))
            of.append(at[starts] + here.start)
        last_kind, open_for = kind[-1], place[-1] + 1
    if words:
        words, of = np.concatenate(words), np.concatenate(of)
        total = np.maximum(np.bincount(of, minlength=passages), 1)
        for n, lag in enumerate(_LAGS):
            again = np.bincount(of[lag:], weights=words[lag:] == words[:-lag], minlength=passages)
            out[:, _KINDS**2 + n] = again / total
        out[:, -2] = sizes / total / 16
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over encoded passages (weights in ``w``)."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, hidden), "tanh": (hidden, gate), "gate": (hidden, gate), "attend": (gate,), "score": (hidden + 1,)}
        self.w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}

    def forward(self, bags: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``bags``: passages of all documents; ``starts``: where each one begins."""
        w, n = self.w, np.diff(np.append(starts, len(bags)))
        h = np.tanh(bags @ w["encode"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        logit = (t * g) @ w["attend"]
        e = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), n))
        a = e / np.repeat(np.add.reduceat(e, starts), n)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "n": n, "p": _sigmoid(z @ w["score"][:-1] + w["score"][-1])}

    def gradients(self, bags: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.w, self.forward(bags, starts)
        error = (f["p"] - labels) / len(labels)
        dz = np.repeat(error[:, None] * w["score"][:-1], f["n"], axis=0)
        da = (dz * f["h"]).sum(1)
        dlogit = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), f["n"]))
        dtg = dlogit[:, None] * w["attend"]
        dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
        dh = f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T
        return {
            "encode": bags.T @ (dh * (1 - f["h"] ** 2)),
            "tanh": f["h"].T @ dt,
            "gate": f["h"].T @ dg,
            "attend": (f["t"] * f["g"]).T @ dlogit,
            "score": np.append(f["z"].T @ error, error.sum()),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01, seed: int = 5) -> AttentionModel:
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for some in np.array_split(order, -(-len(order) // batch)):
                step += 1
                starts = np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
                got = self.gradients(np.concatenate([bags[i] for i in some]), starts, labels[some])
                for k, g in got.items():
                    g = g + 1e-5 * self.w[k]
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.w[k] -= rate * (1 - epoch / epochs) * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, text: bytes | None) -> float:
        """How likely label 1 is; an empty text is scored as one blank passage."""
        return float(self.forward(encode(text), np.array([0]))["p"][0])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, most: int = 4000) -> AttentionModel | None:
    """A model fitted to at most ``most`` labelled documents that are not held out.

    ``labels`` has doc_id and quality (1 good, 0 bad). The sample follows from
    hashed ids. None without labelled documents.
    """
    known = (
        labels.filter("quality is not null and doc_id is not null")
        .filter(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    rows = (
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(known), "doc_id")
        .dropDuplicates(["doc_id"])
        .collect()
    )
    rows.sort(key=lambda r: r["doc_id"])
    if not rows:
        return None
    bags = [encode(bytes(r["text"]) if r["text"] else None) for r in rows]
    return AttentionModel().fit(bags, np.array([float(r["quality"]) for r in rows]))


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """Score in [0, 1]; 0.5 for all texts when there is no model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text.cast("binary"))


def score_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``least`` on) of every document."""
    model = train(documents, labels)
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= least).cast("int"))


def keep_good(
    documents: DataFrame, labelled: DataFrame, labels: DataFrame, least: float = 0.3
) -> DataFrame:
    """``documents`` without those that score under ``least``.

    The model learns from the ``labelled`` documents, which may be others.
    """
    return documents.filter(quality_score(F.col("text"), train(labelled, labels)) >= least)
