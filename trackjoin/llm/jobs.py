"""The corpus operators applied to the tables of a data folder.

Every job is ``(spark, folder) -> DataFrame`` over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackjoin.llm import (
    byte_bpe,
    class_ngrams,
    decontaminate,
    mixing,
    page_text,
    quality,
    repeats,
    resampling,
    sharding,
    simhash,
    site_lines,
    vectors,
    whitening,
)
from trackjoin.llm.common import read_table


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 40, its place there, and its shard of 41."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = sharding.shard(sharding.shard(rows, 40), 41, into="grown_shard")
    return sharding.number_within(rows, "shard")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    return quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which test items."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def remove_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return site_lines.drop_site_lines(
        read_table(spark, folder, "documents").select("doc_id", "source", "text"), F.col("source")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, bits=4)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with the target weights takes."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    return mixing.copies(sizes, mixing.source_targets(sizes)).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("_row"),
    ).drop("_row")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vectors.nearest(rows, F.col("vec_id") % 50 == 0)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(read_table(spark, folder, "pages"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a class-based language model."""
    return class_ngrams.score(read_table(spark, folder, "documents"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every vector."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whiten(rows, components=16, steps=64)


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    return resampling.resample(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        percent=10,
        longest=1,
        buckets=10_000,
        least_words=20,
        seed=2024,
    ).select("doc_id", "n_features", "weight", "score", "rank")


def tokenize_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document in byte-pair tokens, with digests of the numbers and of the text decoded from them.

    ``vocabulary`` is a rank file; without it, the multilingual one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    words = byte_bpe.read_vocabulary(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    rows = read_table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), words).alias("_t"))
    ids = F.col("_t.ids")
    return rows.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("_t.decoded", 256).alias("decoded_sha256"),
    )
