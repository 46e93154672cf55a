"""Every corpus job and the whole pipeline over the tables of a folder."""

import pytest

import corpus_pipeline
from trackjoin.llm import jobs

COLUMNS = {
    "shard_documents": ["doc_id", "size", "text_crc32", "law", "shard", "grown_shard", "slot"],
    "score_quality": ["doc_id", "held_out", "score", "predicted"],
    "near_duplicate_documents": ["doc_id", "fingerprint", "component_id"],
    "mix_sources": ["doc_id", "source", "size", "source_size", "target", "taken"],
    "remove_repeated_text": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "score_language": ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    "draw_like_benchmark": ["doc_id", "n_features", "weight", "score", "rank"],
    "tokenize_documents": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_one_row_per_document(spark, sf0001, name):
    result = getattr(jobs, name)(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert set(COLUMNS[name]) <= set(result.columns)
    assert sorted(r[0] for r in result.select("doc_id").collect()) == sorted(r[0] for r in documents.select("doc_id").collect())


def test_shards_grow_into_the_new_one(spark, sf0001):
    """Growing from 40 to 41 shards moves rows into the new shard only, and slots have no gaps."""
    rows = jobs.shard_documents(spark, sf0001).collect()
    for r in rows:
        assert 0 <= r["shard"] < 40 and r["grown_shard"] in (r["shard"], 40)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_pipeline_keeps_columns_and_clean_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert [c for c in out.columns if c != "shard"] == documents.columns
    rows = out.collect()
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert rows and all(r["text"] == texts[r["doc_id"]] and 0 <= r["shard"] < corpus_pipeline.SHARDS for r in rows)
