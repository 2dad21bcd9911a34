"""Message-log ingest: decode registry-framed Avro values, route them to the
raw tables, quarantine undecodable messages, publish events back as framed
messages, and measure lag, throughput and reconciliation of the log.

Messages are keyed by (topic, partition, offset). Nothing here shuffles
except the per-partition aggregates of the monitoring queries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions.columns import ntz_to_ms
from gamelake.functions.events import KEY_SCHEMA_ID, KIND_BY_TOPIC, KINDS, EventKind, writer_fields
from gamelake.sources import avro

EVENT_TOPICS = [k.topic for k in KINDS]

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("create_time_ms", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("record_content", T.StringType()),
        T.StructField("error_kind", T.StringType()),
    ]
)


def writer_fields_for(topic: str, schema_id: int):
    """Fields of the writer schema a message of this topic names."""
    return writer_fields(KIND_BY_TOPIC[topic], schema_id)


def _valid_schema(topic: Column, schema_id: Column) -> Column:
    cond = None
    for k in KINDS:
        c = (topic == k.topic) & schema_id.isin(*k.schema_ids)
        cond = c if cond is None else cond | c
    return cond


DEFAULT_TOPIC_MAP = {k.topic: k.raw_table for k in KINDS}


def target_table(topic: Column, topic_map: Mapping[str, str] | None = None) -> Column:
    """Raw table of a topic through a literal topic -> table map (null for a
    topic not in the map)."""
    pairs = [F.lit(x) for kv in (topic_map or DEFAULT_TOPIC_MAP).items() for x in kv]
    return F.create_map(*pairs)[topic]


def route_topics(records: DataFrame, topic_map: Mapping[str, str] | None = None) -> DataFrame:
    """Add target_table, the raw table each message's topic lands in."""
    return records.withColumn("target_table", target_table(F.col("topic"), topic_map))


def frame_checks(records: DataFrame) -> DataFrame:
    """Messages of the four event topics with record time in epoch ms, the
    schema id of the frame and the header-level error kind, if any."""
    v = F.col("value")
    schema_id = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast(T.LongType())
    error = (
        F.when(v.isNull(), F.lit("null_value"))
        .when((F.length(v) < 5) | (F.hex(F.substring(v, 1, 1)) != "00"), F.lit("bad_header"))
        .when(~_valid_schema(F.col("topic"), schema_id), F.lit("unknown_schema"))
    )
    return records.filter(F.col("topic").isin(*EVENT_TOPICS)).select(
        "topic",
        "partition",
        "offset",
        F.unix_millis("timestamp").alias("create_time_ms"),
        "value",
        F.when(F.length(v) >= 5, schema_id).alias("schema_id"),
        error.alias("error_kind"),
    )


def _decode(batches):
    return avro.decode_batches(batches, writer_fields_for)


def decode_events(records: DataFrame) -> DataFrame:
    """Decode every message of the four event topics. Decodable messages get
    event_id, player_id and record_content (the record as a JSON object);
    the others get error_kind null_value, bad_header, unknown_schema or
    malformed."""
    return frame_checks(records).mapInArrow(_decode, DECODED_SCHEMA)


def landed_rows(decoded: DataFrame) -> DataFrame:
    """Decodable messages as raw-table rows: target_table, the content and
    the metadata document (CreateTime, offset, partition, topic)."""
    meta = F.to_json(
        F.struct(
            F.col("create_time_ms").alias("CreateTime"),
            F.col("offset").alias("offset"),
            F.col("partition").alias("partition"),
            F.col("topic").alias("topic"),
        )
    )
    return route_topics(decoded.filter(F.col("error_kind").isNull())).select(
        "topic",
        "partition",
        "offset",
        "target_table",
        "create_time_ms",
        "event_id",
        "player_id",
        "record_content",
        meta.alias("record_metadata"),
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Undecodable messages with origin, raw bytes and failure kind."""
    return decoded.filter(F.col("error_kind").isNotNull()).select(
        "topic", "partition", "offset", "create_time_ms", "value", "error_kind"
    )


def dead_letter_summary(dead: DataFrame) -> DataFrame:
    """Dead letters per topic and failure kind with the record-time range."""
    return dead.groupBy("topic", "error_kind").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("message_count"),
        F.timestamp_millis(F.min("create_time_ms")).alias("first_record_time"),
        F.timestamp_millis(F.max("create_time_ms")).alias("last_record_time"),
    )


# ------------------------------------------------------------------ repair

MESSAGE = ["topic", "partition", "offset"]


def messages_to_land(records: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """The messages of the log that no raw table holds with content.

    Only places in the log are compared, so values are read just for the messages
    that are wanted: few after an outage, and then joined by broadcast.
    """
    landed = _landed_places(raw, F.col("record_content").isNotNull())
    wanted = records.filter(F.col("topic").isin(*EVENT_TOPICS)).select(*MESSAGE).join(landed, MESSAGE, "left_anti")
    return records.join(wanted.distinct(), MESSAGE, "left_semi")


def repair_raw(records: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """The raw tables level with the log: each message that has landed or that the
    log holds and decodes, once, with its target_table, record_content,
    record_metadata, event_id and action.

    Landed content stays as it is. The action is kept for it, filled where a message
    had landed without content and the log has it, and added where it had not landed.
    """
    columns = ["target_table", *MESSAGE, "record_content", "record_metadata"]
    decoded = landed_rows(decode_events(messages_to_land(records, raw))).select(*columns, F.lit(False).alias("landed"))
    place = F.from_json("record_metadata", PLACE).alias("m")
    rows = decoded
    for k in KINDS:
        table = raw[k.name].select(F.lit(k.raw_table).alias("target_table"), place, "record_content", "record_metadata")
        rows = rows.unionByName(table.select("*", "m.*", F.lit(True).alias("landed")).drop("m"))
    # Copies of a message count once; of these, landed content comes first.
    rank = F.struct(F.col("record_content").isNotNull(), "landed")
    best = F.max_by(F.struct("record_content", F.col("landed").alias("from_table")), rank)
    merged = rows.groupBy("target_table", *MESSAGE).agg(
        best.alias("best"), F.max_by("record_metadata", "landed").alias("record_metadata"), F.bool_or("landed").alias("landed")
    )
    action = F.when(F.col("best.from_table"), "kept").when(F.col("landed"), "filled").otherwise("added")
    return merged.select(
        *MESSAGE,
        "target_table",
        F.get_json_object("best.record_content", "$.event_id").alias("event_id"),
        action.alias("action"),
        "best.record_content",
        "record_metadata",
    )


# ------------------------------------------------------------------ publish


def _encode_kind(kind: EventKind):
    fields = writer_fields(kind, kind.schema_ids[0])
    topic = kind.topic
    schema_id = kind.schema_ids[0]

    def encode(batches):
        import pyarrow as pa

        for batch in batches:
            keys, values = [], []
            for row in batch.to_pylist():
                pid = row.get("player_id")
                keys.append(None if pid is None else avro.frame(KEY_SCHEMA_ID, avro._write_string(pid)))
                try:
                    values.append(avro.frame(schema_id, avro.encode_record(row, fields)))
                except avro.Unencodable:
                    values.append(None)
            yield pa.RecordBatch.from_pydict(
                {"topic": [topic] * len(keys), "key": keys, "value": values},
                schema=pa.schema([("topic", pa.string()), ("key", pa.binary()), ("value", pa.binary())]),
            )

    return encode


PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def encode_events(events: Mapping[str, DataFrame]) -> DataFrame:
    """Framed Avro messages for the silver events: key player_id under
    schema id 9, value the record under its kind's schema id. A row the
    schema cannot hold gets a null value."""
    parts = []
    for k in KINDS:
        df = events[k.name]
        cols = [f.name for f in k.fields]
        src = df.withColumnRenamed("cards_received_raw", "cards_received") if "cards_received_raw" in df.columns else df
        src = src.select(
            *[ntz_to_ms("event_timestamp").alias("event_timestamp") if c == "event_timestamp" else F.col(c) for c in cols]
        )
        if "usd_price" in cols:
            src = src.withColumn("usd_price", F.col("usd_price").cast(T.DoubleType()))
        parts.append(src.mapInArrow(_encode_kind(k), PUBLISHED_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ monitoring


PLACE = "topic STRING, partition INT, offset BIGINT"


def _landed_places(raw: Mapping[str, DataFrame], which: Column | None = None) -> DataFrame:
    """Topic, partition and offset of the landed rows, or of those that `which` picks."""
    meta = F.from_json("record_metadata", PLACE)
    parts = [raw[k.name].filter(F.lit(True) if which is None else which).select(meta.alias("m")).select("m.*") for k in KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_lag(records: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per topic partition of the log: newest source offset minus newest
    landed offset (source offset + 1 when nothing landed)."""
    src = (
        records.filter(F.col("topic").isin(*EVENT_TOPICS))
        .groupBy("topic", "partition")
        .agg(F.max("offset").alias("source_latest_offset"))
    )
    landed = _landed_places(raw).groupBy("topic", "partition").agg(F.max("offset").alias("landed_latest_offset"))
    j = src.join(landed, ["topic", "partition"], "left")
    lag = F.coalesce(F.col("source_latest_offset") - F.col("landed_latest_offset"), F.col("source_latest_offset") + 1)
    return j.select(
        "topic",
        "partition",
        F.col("source_latest_offset").cast(T.LongType()),
        F.col("landed_latest_offset").cast(T.LongType()),
        lag.cast(T.LongType()).alias("lag"),
    )


def ingest_reconciliation(records: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per topic partition: messages, dead-lettered, landed and pending."""
    checked = decode_events(records)
    src = checked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("source_messages"),
        F.count_if(F.col("error_kind").isNotNull()).alias("dead_lettered"),
    )
    landed = _landed_places(raw).groupBy("topic", "partition").agg(F.count_distinct("offset").alias("landed"))
    j = src.join(landed, ["topic", "partition"], "left")
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast(T.LongType())
    return j.select(
        "topic",
        "partition",
        F.col("source_messages").cast(T.LongType()),
        F.col("dead_lettered").cast(T.LongType()),
        landed_n.alias("landed"),
        (F.col("source_messages") - F.col("dead_lettered") - landed_n).cast(T.LongType()).alias("pending"),
    )


def ingest_throughput(records: DataFrame, every_seconds: int = 10) -> DataFrame:
    """Messages per topic in each window of record time, with the rate per
    second. Windows start at multiples of `every_seconds` since the epoch."""
    every = f"{every_seconds} seconds"
    g = (
        records.filter(F.col("topic").isin(*EVENT_TOPICS))
        .groupBy("topic", F.window("timestamp", every).alias("w"))
        .agg(F.count(F.lit(1)).alias("message_count"))
    )
    return g.select(
        "topic",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("message_count").cast(T.LongType()),
        (F.col("message_count") / F.lit(float(every_seconds))).alias("per_second"),
    )
