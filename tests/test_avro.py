"""The framed Avro codec and the message-log jobs built on it."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from gamelake.functions.events import KINDS
from gamelake.operators import ingest
from gamelake.plans import ingest as ingest_jobs
from gamelake.plans.layers import Layers
from gamelake.streaming import ingest as stream_ingest
from tests.conftest import data_dir

# A made-up chest event for the codec tests.
CHEST = {
    "event_id": "e-1",
    "event_timestamp": 1772410127927,
    "player_id": "p-1",
    "session_id": "s-1",
    "platform": "PC",
    "app_version": "1.2.3",
    "chest_type": "GIANT",
    "chest_source": "CLAN_WAR",
    "cards_received": [
        {"card_id": "a", "card_rarity": "EPIC", "quantity": 3},
        {"card_id": "a", "card_rarity": "EPIC", "quantity": 3},
    ],
    "gold_received": 512,
    "gems_received": -1,
    "contained_legendary": True,
    "queue_position": None,
}


def test_decoded_log_equals_landed_raw_rows(spark):
    root = data_dir("sf0.01")
    layers = Layers(spark, root)
    landed = ingest.landed_rows(ingest.decode_events(layers.table("topic_records")))
    got = {(r.topic, r.partition, r.offset): json.loads(r.record_content) for r in landed.collect()}
    checked = 0
    for k in KINDS:
        for r in layers.raw[k.name].collect():
            m = json.loads(r.record_metadata)
            key = (m["topic"], m["partition"], m["offset"])
            assert key in got
            assert got[key] == json.loads(r.record_content), key
            checked += 1
    assert checked > 0


def test_dead_letters_and_landed_cover_the_log(spark):
    root = data_dir("odd")
    records = Layers(spark, root).table("topic_records")
    decoded = ingest.decode_events(records)
    dead = ingest.dead_letters(decoded).select("topic", "partition", "offset")
    ok = ingest.landed_rows(decoded).select("topic", "partition", "offset")
    source = records.filter(F.col("topic").isin(*ingest.EVENT_TOPICS)).select("topic", "partition", "offset")
    assert dead.intersect(ok).count() == 0
    assert dead.unionByName(ok).exceptAll(source).count() == 0
    assert source.exceptAll(dead.unionByName(ok)).count() == 0
    kinds = {r.error_kind for r in ingest.dead_letters(decoded).select("error_kind").distinct().collect()}
    assert kinds <= {"null_value", "bad_header", "unknown_schema", "malformed"}


def test_published_messages_decode_to_silver_rows(spark, scratch):
    root = data_dir("sf0.01")
    msgs = ingest_jobs.publish_events(spark, root, out=scratch)
    records = msgs.select(
        "key",
        "value",
        "topic",
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    decoded = ingest.decode_events(records)
    assert decoded.filter(F.col("error_kind").isNotNull() & (F.col("error_kind") != "null_value")).count() == 0
    got = {(r.topic, r.event_id): json.loads(r.record_content) for r in ingest.landed_rows(decoded).collect()}
    layers = Layers(spark, root)
    n = 0
    for k in KINDS:
        for row in layers.events[k.name].collect():
            d = row.asDict(recursive=True)
            rec = got.get((k.topic, d["event_id"]))
            if rec is None:
                continue
            for f in k.fields:
                want = d["cards_received_raw" if f.name == "cards_received" else f.name]
                have = rec[f.name]
                if f.name == "event_timestamp":
                    want = int((want - want.__class__(1970, 1, 1)).total_seconds() * 1000)
                if f.kind == "float":
                    assert abs(float(want) - have) < 1e-4
                else:
                    assert have == want, (f.name, have, want)
            n += 1
    assert n == sum(layers.events[k.name].count() for k in KINDS)


def test_ingest_stream_restarts_without_loss_or_repeats(spark, scratch):
    root = data_dir("sf0.01")
    log = spark.read.parquet(f"{root}/topic_records.parquet")
    src = f"{scratch}/log"
    log.filter(F.col("offset") % 2 == 0).write.parquet(f"{src}/topic_records")
    first = stream_ingest.ingest_topics_to_raw(spark, src, out=f"{scratch}/landing")
    n_first = first.count()
    log.filter(F.col("offset") % 2 == 1).write.mode("append").parquet(f"{src}/topic_records")
    again = stream_ingest.ingest_topics_to_raw(spark, src, out=f"{scratch}/landing")
    keys = again.select("topic", "partition", "offset")
    assert keys.count() == keys.distinct().count()
    whole = ingest.landed_rows(ingest.decode_events(log)).count()
    assert n_first < keys.count() == whole


def test_landed_tables_feed_silver(spark, scratch):
    root = data_dir("sf0.01")
    stream_ingest.ingest_topics_to_raw(spark, root, out=scratch)
    landed = stream_ingest.landed_tables(spark, scratch)
    decoded = ingest.landed_rows(ingest.decode_events(Layers(spark, root).table("topic_records")))
    for k in KINDS:
        want = decoded.filter(F.col("target_table") == k.raw_table).select("event_id").distinct().count()
        got = Layers(spark, scratch, raw=landed).events[k.name]
        assert got.count() == want, k.name
    dead = stream_ingest.read_landed(spark, f"{scratch}/tables").filter(F.col("target_table") == "dead_letters")
    assert dead.count() == ingest.dead_letters(ingest.decode_events(Layers(spark, root).table("topic_records"))).count()


def test_dead_letter_summary_matches_records(spark, scratch):
    import datetime as dt
    from collections import defaultdict

    root = data_dir("odd")
    records = ingest_jobs.dead_letter_records(spark, root, out=scratch).collect()
    want = defaultdict(list)
    for r in records:
        want[(r.topic, r.error_kind)].append(r.create_time_ms)
    got = {(r.topic, r.error_kind): r for r in ingest_jobs.dead_letter_summary(spark, root).collect()}
    assert set(got) == set(want)
    for key, times in want.items():
        row = got[key]
        assert row.message_count == len(times)
        first = row.first_record_time.replace(tzinfo=dt.timezone.utc) if row.first_record_time.tzinfo is None else row.first_record_time
        assert int(first.timestamp() * 1000) == min(times)
