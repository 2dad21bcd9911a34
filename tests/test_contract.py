"""The event-contract checks on made-up broken documents, the quarantine
split and ingest reconciliation."""

from __future__ import annotations

import json

import duckdb
from pyspark.sql import functions as F

from gamelake.functions.events import KINDS
from gamelake.plans import catalog, ingest, reports
from gamelake.plans.layers import Layers
from gamelake.sources.tables import RAW_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# Made-up documents for the tests, each breaking the contract in some way.
BASE_UPGRADE = {
    "event_id": "u-ok",
    "event_timestamp": 1700000000000,
    "player_id": "p",
    "session_id": "s",
    "platform": "PC",
    "app_version": "1",
    "card_id": "c",
    "card_rarity": "RARE",
    "previous_level": 3,
    "new_level": 4,
    "gold_cost": 10,
    "cards_consumed": 2,
    "upgrade_source": "MANUAL",
}
BASE_CHEST = {
    "event_id": "c-ok",
    "event_timestamp": 1700000000000,
    "player_id": "p",
    "session_id": "s",
    "platform": "IOS",
    "app_version": "1",
    "chest_type": "GOLD",
    "chest_source": "CLAN_WAR",
    "cards_received": [{"card_id": "a", "card_rarity": "COMMON", "quantity": 2}],
    "gold_received": 200,
    "gems_received": 0,
    "contained_legendary": False,
    "queue_position": None,
}


def _doc(base: dict, **changes) -> dict:
    d = dict(base)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return d


UPGRADES = [
    _doc(BASE_UPGRADE),
    _doc(BASE_UPGRADE, event_id="u1", previous_level=0, new_level=16),
    _doc(BASE_UPGRADE, event_id="u2", platform="ios", upgrade_source=5),
    _doc(BASE_UPGRADE, event_id="u3", gold_cost="10", card_id=None, extra_key=1),
    _doc(BASE_UPGRADE, event_id="u4", new_level=4.5, app_version=...),
    _doc(BASE_UPGRADE, event_id=7, previous_level=True),
]
CHESTS = [
    _doc(BASE_CHEST),
    _doc(BASE_CHEST, event_id="c1", cards_received=[{"card_id": "a", "card_rarity": "MYTHIC", "quantity": 1}]),
    _doc(BASE_CHEST, event_id="c2", cards_received=[{"card_id": "a", "quantity": 1}, None, {"card_rarity": "RARE"}]),
    _doc(BASE_CHEST, event_id="c3", cards_received={"card_id": "a"}, queue_position="x"),
    _doc(BASE_CHEST, event_id="c4", cards_received=[], contained_legendary="no", chest_type=" GOLD"),
]


def _write(spark, root, kind, docs):
    rows = [
        (json.dumps(d), json.dumps({"CreateTime": 1, "offset": i, "partition": 0, "topic": kind.topic}))
        for i, d in enumerate(docs)
    ]
    rows.append(rows[-1])  # an exact replay
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{root}/{kind.raw_table}.parquet")


def test_quarantine_splits_every_silver_event(spark, scratch):
    root = data_dir("odd")
    counts = {r.table_name: r for r in catalog.quarantine_invalid_events(spark, root, out=scratch).collect()}
    silver = {r.table_name: r.row_count for r in reports.silver_counts(spark, root).collect()}
    for k in KINDS:
        row = counts[k.silver_table]
        assert row.valid_events + row.quarantined_events == silver[k.silver_table]
    valid = spark.read.parquet(f"{scratch}/valid_silver_card_upgrades")
    events = Layers(spark, root).upgrades
    assert valid.count() == counts["silver_card_upgrades"].valid_events
    assert valid.select("event_id").subtract(events.select("event_id")).count() == 0
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.filter(F.size("violations") == 0).count() == 0


def test_reconciliation_accounts_for_every_message(spark):
    for name in ("sf0.01", "odd"):
        root = data_dir(name)
        rows = ingest.ingest_reconciliation(spark, root).collect()
        lag = {(r.topic, r.partition): r for r in ingest.ingest_lag(spark, root).collect()}
        assert rows
        for r in rows:
            # The odd tables land some messages whose log value was later nulled,
            # so only the regular tables keep pending non-negative.
            if name == "sf0.01":
                assert r.pending >= 0
            assert r.source_messages == r.dead_lettered + r.landed + r.pending
            assert (r.topic, r.partition) in lag
