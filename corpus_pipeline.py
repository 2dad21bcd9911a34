"""Cleans the table documents for training, and encodes what is left.

Each stage takes all that the one before kept. Its result is written before the
next one starts, so a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm import byte_bpe, decontamination, language_model, personal_data, simhash
from gamelake.llm.jobs import MAX_BITS, RANK_FILE, SHINGLE_WORDS
from gamelake.llm.texts import tokenizer_file
from gamelake.sources.tables import output_root, read_table, write_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are unusual for the trusted text of their language."""
    judged = language_model.classify(docs, read_table(spark, sf_dir, "labels"))
    return judged.filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with passages of the benchmark."""
    found = decontamination.with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind in place of personal data and renews the length."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of the texts that are left."""
    encoded = byte_bpe.encode_texts(docs, tokenizer_file(RANK_FILE))
    return encoded.select("doc_id", F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents; each result lies in the shared
    folder under the number of its stage."""
    folder = output_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
