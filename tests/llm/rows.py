"""Small tables that the tests of the text operators make up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: list, first: int = 0) -> DataFrame:
    """Documents numbered from `first`, with columns whose names an operator
    might want for itself."""
    rows = [(first + i, t, "en", "made up", i, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, labels string")


ODD_TEXTS = [None, "", " ", "a", "\n\n", "the same", "the same", "é中😀\x00\xa0x", "x" * 50_000, "word " * 20_000]
