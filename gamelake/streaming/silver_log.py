"""The silver event tables, kept current from raw tables that are read as
streams.

Two streams run for each raw table, one after the other:

- The first types the new raw rows and stores the best copy that each
  micro-batch has of every event. It keeps no state.
- The second reads only ids, order and keys of these copies. Its state holds,
  for every event, the place of the newest copy in the log and the few keys of
  all copies seen (player, day, hour of sending), however large the events are.
  Where the newest copy has changed, the copy itself is fetched from what the
  first stream stored and goes to the winner log.

The newest logged winner of an event is its current row: a newer copy replaces
an older one however late it comes, an event that moved to another date leaves
its old date, and a replayed micro-batch only logs the same winners again.
Winners are merged into snapshots from time to time.

Every micro-batch and snapshot has a folder of its own, which counts once it is
marked complete. Readers open only the folders that the marks name.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gamelake.functions.events import EventKind
from gamelake.operators.silver import extract_typed, silver_columns
from gamelake.sources.tables import (
    LANDED_RAW_SCHEMA,
    LANDING_PARTITION,
    RAW_SCHEMA,
    completed,
    mark_complete,
    write_table,
)

ORDER_KEYS = ["kafka_ingested_at", "kafka_partition", "kafka_offset"]


def new_folder(parent: str) -> str:
    return f"{parent}/{uuid.uuid4().hex[:12]}"


def read_raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table (a folder of Parquet files, one file, or a partition of the
    landing stream's dataset) as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    sink, _, table = source.partition(f"/{LANDING_PARTITION}=")
    if table:
        # Read through the dataset's own log, which lists committed files only.
        landed = reader.schema(LANDED_RAW_SCHEMA).parquet(sink)
        return landed.filter(F.col(LANDING_PARTITION) == table).select(*RAW_SCHEMA.names)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def _place() -> Column:
    """Where a copy stands in the log. The greatest one is the newest copy; a
    null sorts below any value."""
    return F.struct(*ORDER_KEYS)


def _keys() -> Column:
    """What derived tables are keyed by, for one copy of an event."""
    return F.struct(
        "player_id",
        F.to_date("event_timestamp").alias("activity_date"),
        F.date_trunc("hour", "kafka_ingested_at").cast("timestamp_ntz").alias("sent_hour"),
    )


def best_copies(copies: DataFrame, kind: EventKind) -> DataFrame:
    """The newest copy of each event; null ids form one event."""
    rest = [c for c in silver_columns(kind) if c not in ORDER_KEYS and c != "event_id"]
    best = copies.groupBy("event_id").agg(F.max(F.struct(*ORDER_KEYS, *rest)).alias("w"))
    return best.select("event_id", "w.*").select(*silver_columns(kind))


def _typed_schema(spark: SparkSession, kind: EventKind):
    return extract_typed(spark.createDataFrame([], RAW_SCHEMA), kind).select(*silver_columns(kind)).schema


def _open(spark: SparkSession, schema, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _run_copies(raw_stream: DataFrame, kind: EventKind, state: str):
    """Start the stream that stores typed copies."""
    table = kind.silver_table

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = new_folder(f"{state}/copies/{table}")
        best_copies(batch, kind).write.parquet(folder)
        mark_complete(batch.sparkSession, f"{state}/copy_marks/{table}", batch_id, folder)

    writer = extract_typed(raw_stream, kind).writeStream.foreachBatch(write)
    return writer.option("checkpointLocation", f"{state}/checkpoints/copies/{table}").trigger(availableNow=True).start()


def _run_winners(spark: SparkSession, kind: EventKind, state: str):
    """Start the stream that logs the events whose newest copy changed."""
    table, schema = kind.silver_table, _typed_schema(spark, kind)
    copies = completed(spark, f"{state}/copy_marks/{table}")
    # A run that ended has logged every copy stored before it.
    logged = max(completed(spark, f"{state}/logged_marks/{table}"), default=-1)
    recent = [c.folder for n, c in copies.items() if n > logged]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = new_folder(f"{state}/winners/{table}")
        stored = _open(session, schema, recent).withColumn("_place", _place())
        same = F.col("changed.event_id").eqNullSafe(F.col("stored.event_id")) & (F.col("newest") == F.col("_place"))
        winners = batch.alias("changed").join(stored.alias("stored"), same)
        winners.select(*[f"stored.{c}" for c in silver_columns(kind)], "keys").write.parquet(folder)
        mark_complete(session, f"{state}/winner_marks/{table}", batch_id, folder)

    small = spark.readStream.schema(schema).parquet(f"{state}/copies/{table}/*")
    # Events without an id are one event: the keys of all its copies would grow without end.
    keys = F.collect_set(F.when(F.col("event_id").isNotNull(), _keys()))
    changed = small.groupBy("event_id").agg(F.max(_place()).alias("newest"), keys.alias("keys"))
    writer = changed.writeStream.outputMode("update").foreachBatch(write)
    return writer.option("checkpointLocation", f"{state}/checkpoints/winners/{table}").trigger(availableNow=True).start()


def update_winners(spark: SparkSession, sources: dict[EventKind, str], state: str, max_files: int | None = None) -> None:
    """Log the winners among all raw rows that have arrived in `sources`."""
    running = [_run_copies(read_raw_stream(spark, source, max_files), k, state) for k, source in sources.items()]
    for query in running:
        query.awaitTermination()
    stored = {k: completed(spark, f"{state}/copy_marks/{k.silver_table}") for k in sources}
    running = [_run_winners(spark, k, state) for k in sources if stored[k]]
    for query in running:
        query.awaitTermination()
    for k, marks in stored.items():
        if marks:
            mark_complete(spark, f"{state}/logged_marks/{k.silver_table}", max(marks), marks[max(marks)].folder)


def last_batch(spark: SparkSession, state: str, kind: EventKind) -> int:
    """The newest micro-batch in the winner log, -1 before the first one."""
    return max(completed(spark, f"{state}/winner_marks/{kind.silver_table}"), default=-1)


def logged_winners(spark: SparkSession, state: str, kind: EventKind, after: int = -1, upto: int | None = None) -> DataFrame:
    """Silver columns and keys of the winners logged after one micro-batch up to
    another; the newest one of each event."""
    marks = completed(spark, f"{state}/winner_marks/{kind.silver_table}")
    folders = [m.folder for n, m in marks.items() if n > after and (upto is None or n <= upto)]
    keys = "array<struct<player_id:string,activity_date:date,sent_hour:timestamp_ntz>>"
    schema = spark.createDataFrame([], _typed_schema(spark, kind)).withColumn("keys", F.lit(None).cast(keys)).schema
    log = _open(spark, schema, folders)
    rest = [c for c in log.columns if c not in ORDER_KEYS and c != "event_id"]
    newest = log.groupBy("event_id").agg(F.max(F.struct(*ORDER_KEYS, *rest)).alias("w"))
    return newest.select("event_id", "w.*").select(*log.columns)


def touched_keys(spark: SparkSession, state: str, kind: EventKind, after: int, upto: int) -> DataFrame:
    """player_id, activity_date and sent_hour of all copies of the events that
    changed after one micro-batch up to another. They cover where these events
    are now and where they were before."""
    changed = logged_winners(spark, state, kind, after, upto)
    with_id = changed.filter("event_id IS NOT NULL").select(F.inline("keys"))
    # Every former winner without an id is in the log.
    marks = completed(spark, f"{state}/winner_marks/{kind.silver_table}")
    folders = [m.folder for n, m in marks.items() if n <= upto]
    without = _open(spark, _typed_schema(spark, kind), folders).filter("event_id IS NULL").select(_keys().alias("k"))
    moved = changed.filter("event_id IS NULL").select("event_id").limit(1)
    return with_id.union(without.join(moved, F.lit(True), "left_semi").select("k.*")).distinct()


def snapshots(spark: SparkSession, state: str, kind: EventKind) -> dict[int, Row]:
    """The complete snapshots by the last micro-batch each covers."""
    return completed(spark, f"{state}/snapshot_marks/{kind.silver_table}")


def on_days(df: DataFrame, day: Column, days: list | None) -> DataFrame:
    """Rows on some UTC days (None in the list: without a day); all rows
    without a list."""
    if days is None:
        return df
    known = [d for d in days if d is not None]
    wanted = day.isin(*known) if known else F.lit(False)
    return df.filter(wanted | day.isNull() if len(known) < len(days) else wanted)


def silver_as_of(
    spark: SparkSession, state: str, kind: EventKind, upto: int | None = None, days: list | None = None
) -> DataFrame:
    """The silver table after micro-batch `upto` (None: the newest), optionally
    only on the given UTC days.

    It is the newest snapshot before that, without the events logged since, plus
    these. The snapshot is partitioned by day, so only the days asked for are
    read.
    """
    columns = silver_columns(kind)
    known = {n: s for n, s in snapshots(spark, state, kind).items() if upto is None or n <= upto}
    after = max(known, default=-1)
    recent = logged_winners(spark, state, kind, after, upto).select(*columns)
    newer = on_days(recent, F.to_date("event_timestamp"), days)
    if not known:
        return newer
    schema = _typed_schema(spark, kind).add("event_date", "date")
    snapshot = on_days(spark.read.schema(schema).parquet(known[after].folder), F.col("event_date"), days)
    changed = recent.select(F.col("event_id").alias("_id"))
    kept = snapshot.join(changed, F.col("event_id").eqNullSafe(F.col("_id")), "left_anti")
    return kept.select(*columns).unionByName(newer)


def compact_silver(spark: SparkSession, state: str, kind: EventKind) -> int | None:
    """Write the maintained table as a new snapshot of every logged micro-batch;
    returns the last one it covers (None without a log). Nothing is removed."""
    upto = last_batch(spark, state, kind)
    if upto < 0:
        return None
    if upto not in snapshots(spark, state, kind):
        folder = new_folder(f"{state}/snapshots/{kind.silver_table}")
        current = silver_as_of(spark, state, kind, upto).withColumn("event_date", F.to_date("event_timestamp"))
        write_table(current, folder, partition_by="event_date")
        mark_complete(spark, f"{state}/snapshot_marks/{kind.silver_table}", upto, folder)
    return upto
