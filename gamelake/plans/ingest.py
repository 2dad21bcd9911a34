"""Jobs over the message log: dead letters, publishing, lag and
reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelake.operators import ingest
from gamelake.plans.layers import Layers
from gamelake.sources.tables import landing_sink, output_root, write_table


def dead_letter_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the undecodable messages of the four event topics to a
    dead-letter table and return it."""
    layers = Layers(spark, root)
    dead = ingest.dead_letters(ingest.decode_events(layers.table("topic_records")))
    return write_table(dead, f"{out or output_root(spark)}/dead_letters")


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per topic and failure kind with their time range."""
    layers = Layers(spark, root)
    return ingest.dead_letter_summary(ingest.dead_letters(ingest.decode_events(layers.table("topic_records"))))


def repair_raw_tables(spark: SparkSession, root: str, out: str | None = None, log: str | None = None) -> DataFrame:
    """Write the raw tables anew, level with the message log, and tell for each
    message whether it was kept, filled or added.

    The four tables are written under `out` by one write, in the layout of the
    landing stream, so `out` is a root folder like any other once the job is done.
    The tables under `root` stay as they are: a job that fails replaces none of them.
    `log` is the folder that holds the message log if `root` doesn't.
    """
    records = Layers(spark, log or root).table("topic_records")
    repaired = ingest.repair_raw(records, Layers(spark, root).raw)
    written = write_table(repaired, landing_sink(out or output_root(spark, "repaired")), partition_by="target_table")
    return written.select(*ingest.MESSAGE, "target_table", "event_id", "action")


def publish_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Encode the silver events as framed Avro messages, write them in the
    message layout (topic, key, value) by topic, and return them."""
    layers = Layers(spark, root)
    msgs = ingest.encode_events(layers.events)
    path = f"{out or output_root(spark)}/messages"
    return write_table(msgs, path, partition_by="topic").select("topic", "key", "value")


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: newest source offset minus newest landed offset."""
    layers = Layers(spark, root)
    return ingest.ingest_lag(layers.table("topic_records"), layers.raw)


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages landed, dead-lettered and pending."""
    layers = Layers(spark, root)
    return ingest.ingest_reconciliation(layers.table("topic_records"), layers.raw)
