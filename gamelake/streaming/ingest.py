"""Streaming ingest of the message log.

The log is read as a stream in Kafka's column layout (the Kafka source, or
a file stream of the same columns). Each micro-batch is decoded once and
lands in one Parquet file sink partitioned by target table: the four raw
tables and a dead-letter table side by side. The file sink records every
committed batch in its metadata log, so a restart from the checkpoint
neither loses a message nor lands one twice, and readers see committed
files only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.functions.events import KINDS
from gamelake.operators import ingest
from gamelake.sources.tables import TOPIC_RECORD_SCHEMA, landing_sink, output_root, read_raw, table_path

DEAD_LETTER_TABLE = "dead_letters"

LANDED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "target_table",
    "create_time_ms",
    "event_id",
    "player_id",
    "record_content",
]


def read_log_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """The message log as a stream. fmt "kafka" reads a broker (options name
    the servers and topics); a file format reads files of the same columns."""
    reader = spark.readStream.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        return reader.load()
    if os.path.isfile(source):
        # A file stream watches a folder; a single file is its folder filtered to that name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.schema(TOPIC_RECORD_SCHEMA).load(source)


def read_topics(
    spark: SparkSession,
    source: str,
    topics: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The chosen topics of the log as a stream (all four event topics by
    default); the topic filter is pushed to the scan."""
    opts = dict(options or {})
    wanted = topics or ingest.EVENT_TOPICS
    if fmt == "kafka":
        opts.setdefault("subscribe", ",".join(wanted))
    return read_log_stream(spark, source, fmt, opts).filter(F.col("topic").isin(*wanted))


def landing_rows(records: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages into landing-sink rows: landed
    messages under their raw table, undecodable ones under dead_letters.
    One projection over one decode, so each message is decoded once."""
    decoded = ingest.decode_events(records)
    ok = F.col("error_kind").isNull()
    meta = F.to_json(
        F.struct(
            F.col("create_time_ms").alias("CreateTime"),
            F.col("offset").alias("offset"),
            F.col("partition").alias("partition"),
            F.col("topic").alias("topic"),
        )
    )
    return decoded.select(
        "topic",
        "partition",
        "offset",
        F.when(ok, ingest.target_table(F.col("topic"))).otherwise(F.lit(DEAD_LETTER_TABLE)).alias("target_table"),
        "create_time_ms",
        "event_id",
        "player_id",
        "record_content",
        F.when(ok, meta).alias("record_metadata"),
        F.when(~ok, F.col("value")).alias("value"),
        "error_kind",
    )


def start_landing(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Start the landing stream into `sink`; returns the StreamingQuery."""
    writer = (
        landing_rows(records)
        .writeStream.format("parquet")
        .partitionBy("target_table")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(sink)


def read_landed(spark: SparkSession, sink: str) -> DataFrame:
    """All rows of the landing sink (committed batches only); none before the
    first message."""
    schema = landing_rows(spark.createDataFrame([], TOPIC_RECORD_SCHEMA)).schema
    return spark.read.schema(schema).parquet(sink)


def ingest_topics_to_raw(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the message log under `root` into the raw tables and the
    dead-letter table, then return the landed messages.

    Calling it again with the same `out` resumes from the checkpoint there.
    Jobs over raw tables take `out` as their root folder.
    """
    out = out or output_root(spark, "landing")
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else None
    stream = read_topics(spark, table_path(root, "topic_records"), options=opts)
    q = start_landing(stream, landing_sink(out), f"{out}/checkpoint")
    q.awaitTermination()
    return (
        read_landed(spark, landing_sink(out))
        .filter(F.col("target_table") != DEAD_LETTER_TABLE)
        .select(*LANDED_COLUMNS)
    )


def landed_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The four raw tables landed under `out`, keyed by event kind name."""
    return {k.name: read_raw(spark, out, k) for k in KINDS}


def throughput_updates(records: DataFrame, every_seconds: int = 10) -> DataFrame:
    """Streaming per-topic window counts; in update mode each micro-batch
    emits the running count of every window it touched."""
    return ingest.ingest_throughput(records, every_seconds)


def ingest_throughput(spark: SparkSession, root: str, out: str | None = None, every_seconds: int = 10) -> DataFrame:
    """Messages per topic and window of record time over the log read as a
    stream.

    The running counts live in the stream's state store, so every message is
    counted once however late it arrives and a restart resumes from the
    checkpoint. Each micro-batch appends its updated windows to a log; a
    window's final count is its largest logged count, so a replayed batch,
    which logs the same counts again, changes nothing.
    """
    out = out or output_root(spark, "throughput")
    updates = f"{out}/updates"
    stream = read_log_stream(spark, table_path(root, "topic_records"))

    def log_batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates)

    q = (
        throughput_updates(stream, every_seconds)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(log_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return final_throughput(spark, updates)


def final_throughput(spark: SparkSession, updates: str) -> DataFrame:
    """Final window counts from the update log: the largest count per window."""
    return (
        spark.read.parquet(updates)
        .groupBy("topic", "window_start", "window_end")
        .agg(F.max("message_count").alias("message_count"), F.max("per_second").alias("per_second"))
        .select("topic", "window_start", "window_end", "message_count", "per_second")
    )
