"""Jobs over the tables of a text corpus. Each takes a Spark session and the
folder that holds the tables, and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm import (
    byte_bpe,
    collocations,
    decontamination,
    language_model,
    licence_scan,
    main_text,
    personal_data,
    quality_rules,
    repeated_text,
    simhash,
    token_files,
    toxicity,
)
from gamelake.llm.texts import tokenizer_file
from gamelake.sources.tables import output_root, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Written behind the ids of every document.
END_ID = 1

#: Personal data that is counted by itself.
SETTLED_KINDS = ("email", "ip", "card", "phone")

#: Near duplicates: words in a shingle, and bits in which linked ones differ.
SHINGLE_WORDS, MAX_BITS = 3, 3

#: Phrases reported for each language.
PHRASES = 2000


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as
    counts and digests."""
    vocabulary = tokenizer_file(RANK_FILE)
    encoded = byte_bpe.encode_texts(read_table(spark, root, "documents"), vocabulary)
    return byte_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_and_read_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents as token files in document order, and
    report from the files where each document starts and a checksum of its ids."""
    path = f"{output_root(spark, 'tokens')}/documents"
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_file(WORD_FILE), END_ID, path)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, tokeniser fertility and verdict of the quality rules for every
    document."""
    measured = quality_rules.measure(read_table(spark, root, "documents"), tokenizer_file(PIECE_FILE))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules.judge(measured).select(*first, "lang", "chars_per_token", "byte_share", "token_entropy")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id in its group
    of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licence_scan.scan_licences(read_table(spark, root, "documents"))
    named = F.filter("notices", lambda n: n.key.isin([n.key for n in licence_scan.NAMES]))
    starts = F.transform("named", lambda n: n.start)
    label = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")
    return found.withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        label("named").alias("base_labels"),
        label("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n.share)), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the kinds that
    patterns and checksums settle, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    settled = F.filter("spans", lambda s: s.kind.isin(*SETTLED_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(listed(settled), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, SETTLED_KINDS), digest, listed("spans").alias("spans"))


def model_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and
    whether it is usual for its language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    scored = language_model.classify(docs, read_table(spark, root, "labels"))
    perplexity, limit = F.exp("surprise").alias("perplexity"), F.exp("surprise_limit").alias("perplexity_limit")
    return scored.select("doc_id", "lang", "n_scored", perplexity, limit, "kept")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages of the benchmark: a row for each place."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long strings that the corpus has
    earlier, as counts and a digest."""
    found = repeated_text.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, by the checksum of
    their id, teaches the models nothing, so their scores show how well the
    models judge new text."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(read_table(spark, root, "documents"), labels)
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "n_words", "evidence")


def strongest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(read_table(spark, root, "documents"), PHRASES)
