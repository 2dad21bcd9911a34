"""Silver layer: typed, deduplicated event tables, the chest-drop table, the
player x day activity summary and player profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions.columns import EPOCH_NTZ, spend_segment
from gamelake.functions.events import (
    CHESTS,
    KINDS,
    METADATA_SCHEMA,
    PURCHASES,
    TRADES,
    UPGRADES,
    EventKind,
    Field,
    content_schema,
)

LOG_COLUMNS = ["kafka_offset", "kafka_partition", "kafka_ingested_at"]

def latest_first() -> list[Column]:
    """Order of the copies of one event: the newest landed copy first. Nulls
    lose every comparison."""
    return [
        F.col("kafka_ingested_at").desc_nulls_last(),
        F.col("kafka_partition").desc_nulls_last(),
        F.col("kafka_offset").desc_nulls_last(),
    ]


def silver_columns(kind: EventKind) -> list[str]:
    names = [f.name for f in kind.fields]
    if kind is CHESTS:
        names = ["cards_received_raw" if n == "cards_received" else n for n in names]
    return names + LOG_COLUMNS


def parse_raw(raw: DataFrame, kind: EventKind) -> DataFrame:
    """Parse the two JSON columns of a raw table into structs `c` and `m`.

    Fields are read by exact name and extra keys are ignored. Text and prices
    are still variants here.
    """
    strict = {"mode": "FAILFAST"}
    return raw.select(
        F.from_json("record_content", content_schema(kind), strict).alias("c"),
        F.from_json("record_metadata", METADATA_SCHEMA, strict).alias("m"),
    )


def _ms_to_ntz_sql(expr: str) -> str:
    return f"timestampadd(MILLISECOND, {expr}, {EPOCH_NTZ})"


def _typed_value(value: str, name: str, kind: str) -> str:
    """SQL for a text or price held in a variant; any other JSON type fails."""
    as_type, json_types = ("DECIMAL(12,2)", "BIGINT|DECIMAL.*|DOUBLE") if kind == "float" else ("STRING", "STRING")
    return (
        f"CASE WHEN {value} IS NULL OR is_variant_null({value}) THEN NULL"
        f" WHEN schema_of_variant({value}) RLIKE '^({json_types})$' THEN CAST({value} AS {as_type})"
        f" ELSE CAST(raise_error('wrong JSON type of {name}') AS {as_type}) END"
    )


def _field_sql(f: Field) -> str:
    """SQL for the typed value of one field of the parsed document `c`."""
    src = f"c.`{f.name}`"
    if f.name == "event_timestamp":
        return _ms_to_ntz_sql(src)
    if f.kind == "drops":
        card, rarity = (_typed_value(f"d.{n}", n, "string") for n in ("card_id", "card_rarity"))
        return f"transform({src}, d -> named_struct('card_id', {card}, 'card_rarity', {rarity}, 'quantity', d.quantity))"
    return _typed_value(src, f.name, f.kind) if f.kind in ("string", "enum", "float") else src


def extract_typed(raw: DataFrame, kind: EventKind) -> DataFrame:
    """Typed rows of a raw table, one per landed copy. A missing key or JSON
    null gives null; a value of the wrong JSON type fails the job.

    Epoch milliseconds become UTC wall-clock TIMESTAMP_NTZ; offset, partition
    and CreateTime are lifted from the metadata. Prices are rounded half-up to
    cents as DECIMAL(12,2).
    """
    exprs = []
    for f in kind.fields:
        name = "cards_received_raw" if (kind is CHESTS and f.name == "cards_received") else f.name
        exprs.append(f"{_field_sql(f)} AS `{name}`")
    exprs += [
        "CAST(m.offset AS BIGINT) AS kafka_offset",
        "CAST(m.partition AS INT) AS kafka_partition",
        f"{_ms_to_ntz_sql('m.CreateTime')} AS kafka_ingested_at",
    ]
    return parse_raw(raw, kind).selectExpr(*exprs)


def dedup_latest(df: DataFrame, key: str | list[str] = "event_id", order: list[Column] | None = None) -> DataFrame:
    """Keep one row per key: the first in `order` (default: newest landed copy).

    Null keys form one group. The filter on row_number plans as a
    WindowGroupLimit on both sides of the shuffle, so each map task keeps only
    its own best copy per key before anything moves; a key with a huge number
    of copies costs no more than a key with two.
    """
    w = Window.partitionBy(key).orderBy(*(order or latest_first()))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def silver_events(raw: DataFrame, kind: EventKind) -> DataFrame:
    """The silver table of one event kind: typed, one row per event_id."""
    return dedup_latest(extract_typed(raw, kind)).select(*silver_columns(kind))


def gem_purchases(raw: DataFrame) -> DataFrame:
    return silver_events(raw, PURCHASES)


def card_upgrades(raw: DataFrame) -> DataFrame:
    return silver_events(raw, UPGRADES)


def chest_openings(raw: DataFrame) -> DataFrame:
    return silver_events(raw, CHESTS)


def player_trades(raw: DataFrame) -> DataFrame:
    return silver_events(raw, TRADES)


def chest_cards(chests: DataFrame) -> DataFrame:
    """One row per card drop of each chest; empty or missing arrays give no
    row and repeated cards stay separate rows."""
    return chests.select(
        "event_id",
        "event_timestamp",
        "player_id",
        "chest_type",
        "chest_source",
        F.inline("cards_received_raw"),
    )


def all_events(events: dict[str, DataFrame]) -> DataFrame:
    """Bag union of the acting player, platform and time of every event."""
    parts = [events[k.name].select("player_id", "platform", "event_timestamp") for k in KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _activity_rows(events: dict[str, DataFrame]) -> DataFrame:
    """Every event as (player, time) plus, for purchases, the purchase
    measures; other kinds carry nulls there."""
    p = events[PURCHASES.name].select(
        "player_id",
        "event_timestamp",
        F.lit(1).alias("_purchase"),
        "usd_price",
        "gem_amount",
        F.coalesce("is_first_purchase", F.lit(False)).cast(T.IntegerType()).alias("_first"),
        F.col("promotion_id").isNotNull().cast(T.IntegerType()).alias("_promo"),
    )
    parts = [p]
    for k in KINDS:
        if k is PURCHASES:
            continue
        parts.append(
            events[k.name].select(
                "player_id",
                "event_timestamp",
                F.lit(0).alias("_purchase"),
                F.lit(None).cast(T.DecimalType(12, 2)).alias("usd_price"),
                F.lit(None).cast(T.IntegerType()).alias("gem_amount"),
                F.lit(0).alias("_first"),
                F.lit(0).alias("_promo"),
            )
        )
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def player_days(events: dict[str, DataFrame]) -> DataFrame:
    """Player x UTC day summary: one row per acting player_id and
    activity_date with the first and last event time of the day and the
    day's purchase measures (purchases, spend, priced purchases, gems,
    first-purchase flags, promoted purchases, first and last purchase time).

    Counterparties do not count; a null player_id or a null time is kept as
    its own group. DAU, revenue, profiles, cohorts and the spending
    distribution are all aggregates of this table, which holds at most
    players x days rows however many events one player sends, so no later
    step sees a hot player at event grain.
    """
    purchase = F.col("_purchase") == 1
    return (
        _activity_rows(events)
        .groupBy("player_id", F.to_date("event_timestamp").alias("activity_date"))
        .agg(
            F.min("event_timestamp").alias("first_ts"),
            F.max("event_timestamp").alias("last_ts"),
            F.sum("_purchase").cast(T.LongType()).alias("purchases"),
            F.sum("usd_price").alias("spend"),
            F.count("usd_price").alias("priced"),
            F.sum(F.col("gem_amount").cast(T.LongType())).alias("gems"),
            F.sum("_first").cast(T.LongType()).alias("first_flags"),
            F.sum("_promo").cast(T.LongType()).alias("promos"),
            F.min(F.when(purchase, F.col("event_timestamp"))).alias("first_purchase_ts"),
            F.max(F.when(purchase, F.col("event_timestamp"))).alias("last_purchase_ts"),
        )
    )


def _activity_aggs() -> list[Column]:
    return [
        F.min("first_ts").alias("first_seen_at"),
        F.max("last_ts").alias("last_seen_at"),
        F.count("activity_date").cast(T.LongType()).alias("active_days"),
    ]


def _spend_aggs() -> list[Column]:
    return [
        F.sum("spend").alias("_spend"),
        F.sum("purchases").alias("_purchases"),
        F.min("first_purchase_ts").alias("_first_purchase"),
        F.max("last_purchase_ts").alias("_last_purchase"),
    ]


def _spend_columns() -> list[Column]:
    known = F.col("player_id").isNotNull()
    spend = F.when(known, F.coalesce(F.col("_spend"), F.lit(0))).otherwise(F.lit(0)).cast(T.DecimalType(22, 2))
    purchases = F.when(known, F.coalesce(F.col("_purchases"), F.lit(0))).otherwise(F.lit(0)).cast(T.LongType())
    return [
        spend.alias("total_spend_usd"),
        purchases.alias("total_purchases"),
        F.when(known, F.col("_first_purchase")).alias("first_purchase_at"),
        F.when(known, F.col("_last_purchase")).alias("last_purchase_at"),
    ]


def player_activity(days: DataFrame) -> DataFrame:
    """Per player: first_seen_at, last_seen_at and active_days (distinct UTC
    days with an event)."""
    return days.groupBy("player_id").agg(*_activity_aggs())


def player_spend(days: DataFrame) -> DataFrame:
    """Per player: lifetime spend and purchase count (0 without purchases)
    and first and last purchase time. A null player_id gets 0 and null."""
    return days.groupBy("player_id").agg(*_spend_aggs()).select("player_id", *_spend_columns())


def player_profiles_from_days(days: DataFrame) -> DataFrame:
    """One row per acting player (null ids form one row, with spend and
    purchases 0): activity, lifetime spend, strict-bound segment and account
    age in days. Activity and spend come from one aggregation."""
    g = days.groupBy("player_id").agg(*_activity_aggs(), *_spend_aggs())
    p = g.select("player_id", "first_seen_at", "last_seen_at", "active_days", *_spend_columns())
    return p.select(
        "player_id",
        "first_seen_at",
        "last_seen_at",
        "active_days",
        "total_spend_usd",
        "total_purchases",
        "first_purchase_at",
        "last_purchase_at",
        spend_segment("total_spend_usd").alias("player_segment"),
        F.datediff(F.to_date("last_seen_at"), F.to_date("first_seen_at")).alias("account_age_days"),
    )


def player_profiles(events: dict[str, DataFrame], days: DataFrame | None = None) -> DataFrame:
    """Player profiles of the silver event tables."""
    return player_profiles_from_days(days if days is not None else player_days(events))
