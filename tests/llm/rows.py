"""Small invented documents: nulls, empty and long texts, ties, repeats and
extra columns whose names the operators also use."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " key string, row long, size long, score string, shard string, fingerprint string"
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows`` are (doc_id, text, source)."""
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), "k", 1, 2, "s", "h", "f") for i, t, s in rows], SCHEMA
    )


def words(seed: int, count: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(count))


def odd_rows() -> list[tuple]:
    return [
        (1, words(1, 60), "a"),
        (2, words(1, 60), "b"),
        (2, words(1, 60), "b"),
        (3, None, "a"),
        (4, "", None),
        (None, words(2, 40), None),
        (None, words(2, 40), None),
        (5, " \n\t ", "a"),
        (6, words(3, 5000), "c"),
        (7, "é ü — ß one", "c"),
        (8, words(1, 59) + " changed", "a"),
    ]
