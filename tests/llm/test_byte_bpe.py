import base64
import hashlib
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_rows
from trackjoin.llm import byte_bpe, jobs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks):
    with open(ranks, "rb") as lines:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def test_ids_equal_those_of_an_independent_encoder(spark, ranks, plain):
    spaces = ["a b  c   d\n e \t f", "x  y 　z   w", " lead", "trail ", "it's we'll 'S", "é à ü ô", "a \u0085b"]
    marks = ["<|endoftext|> <s>", "日本 語 の 文", "👍🏽 👨‍👩‍👧 flag🇩🇪", "q" * 5000, " ".join(["same words"] * 3000), "\x00 \x1f \x7f x"]
    rows = [*odd_rows(), *((100 + i, t, "a") for i, t in enumerate(spaces + marks))]
    words = byte_bpe.read_vocabulary(ranks)
    out = documents(spark, rows).select("text", byte_bpe.encode(F.col("text"), words).alias("ids"))
    found = out.withColumn("back", byte_bpe.decode(F.col("ids"), words)).collect()
    assert len(found) == len(rows)
    for text, ids, back in found:
        assert ids == plain.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")


def test_characters_split_over_tokens(spark, ranks, plain):
    words = byte_bpe.read_vocabulary(ranks)
    text = "one 👨‍👩‍👧 two 𒀀𒀁 é"
    ids = plain.encode_ordinary(text)
    row = documents(spark, [(1, text, "a"), (2, "é x", "a")]).orderBy("doc_id").select(
        byte_bpe.token_starts(byte_bpe.encode(F.col("text"), words), words)
    ).collect()[0][0]
    at, want = 0, []
    for i in ids:
        want.append(len(text.encode()[: at + 1].decode(errors="replace")) - 1)
        at += len(plain.decode_single_token_bytes(i))
    assert row == want and len(set(row)) < len(row)


def test_unknown_numbers_decode_to_null(spark, ranks):
    words = byte_bpe.read_vocabulary(ranks)
    ids = spark.createDataFrame([([5, 999_999],), ([5, None],), (None,), ([],), ([5],)], "ids array<int>")
    found = [r[0] for r in ids.coalesce(1).select(byte_bpe.decode(F.col("ids"), words)).collect()]
    assert found[:3] == [None] * 3 and bytes(found[3]) == b"" and len(found[4]) == 1


def test_small_batches_give_the_same_tokens(ranks, plain, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(byte_bpe, "PIECES", 2)
    monkeypatch.setattr(byte_bpe, "MEMORY", 2)
    texts = ["", "alpha beta", "", "", "gamma delta epsilon", "z"]
    rows = pa.array([t.encode() for t in texts])
    parts = byte_bpe._batches(rows, byte_bpe._bytes_of(rows)[1], 7)
    encoder = byte_bpe.Encoder(byte_bpe.read_vocabulary(ranks))
    ids = [i for part in parts for i in encoder.encode(part).to_pylist()]
    assert len(parts) > 2 and ids == [plain.encode_ordinary(t) for t in texts]


def test_job_digests(spark, sf0001, plain):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.tokenize_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = plain.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
