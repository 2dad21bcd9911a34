"""Keeping the silver tables, the chest-drop table, first purchases, the
profiles and the marts current as raw rows arrive.

Silver tables come from the winner logs (`silver_log`). The tables built on them
are kept as changes (`change_table`): a refresh looks up which keys the events
changed since the last one belong to or belonged to, and writes the new rows of
these keys only. Late events therefore restate old days, cohorts and segments.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamelake.functions.events import CHESTS, KINDS, PURCHASES, TRADES, UPGRADES, EventKind
from gamelake.operators import gold
from gamelake.operators.rules import compare_first_purchase, numbers_across_buckets
from gamelake.operators.silver import chest_cards, player_days, player_profiles_from_days
from gamelake.plans.catalog import GOLD_TABLES
from gamelake.plans.layers import Layers
from gamelake.plans.marts import CHEST_CARD_COLUMNS
from gamelake.sources.tables import output_root, raw_source, write_table
from gamelake.streaming.change_table import ChangeTable
from gamelake.streaming.silver_log import (
    ORDER_KEYS,
    compact_silver,
    last_batch,
    logged_winners,
    new_folder,
    silver_as_of,
    snapshots,
    touched_keys,
    update_winners,
)


def maintained_silver(spark: SparkSession, state: str, kind: EventKind) -> DataFrame:
    """The silver table as it was last refreshed."""
    return silver_as_of(spark, state, kind)


def refresh_silver(
    spark: SparkSession,
    raw_sources: dict[str, str],
    state: str,
    max_files_per_trigger: int | None = None,
    compact_after: int | None = 20,
) -> dict[str, DataFrame]:
    """Take in everything that arrived in the given raw tables and return the
    maintained silver tables keyed by event kind name.

    raw_sources maps event kind names to raw tables (a folder that receives
    new files, or one file). When at least `compact_after` micro-batches were
    logged since the newest snapshot, a new snapshot is written first, so reads
    stay proportional to recent changes.
    """
    kinds = [k for k in KINDS if k.name in raw_sources]
    update_winners(spark, {k: raw_sources[k.name] for k in kinds}, state, max_files_per_trigger)
    for k in kinds:
        since = last_batch(spark, state, k) - max(snapshots(spark, state, k), default=-1)
        if compact_after is not None and since >= compact_after:
            compact_silver(spark, state, k)
    return {k.name: maintained_silver(spark, state, k) for k in kinds}


def raw_sources_under(spark: SparkSession, root: str, kinds: tuple[EventKind, ...] = KINDS) -> dict[str, str]:
    """The locations of raw tables under a root folder."""
    return {k.name: raw_source(spark, root, k)[0] for k in kinds}


def stream_silver_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep the four silver tables current from the raw tables read as
    streams; returns each event's winning copy and its event date."""
    state = state or output_root(spark, "silver-stream")
    events = refresh_silver(spark, raw_sources_under(spark, root), state)
    parts = [
        events[k.name].select(
            F.lit(k.silver_table).alias("table_name"),
            "event_id",
            "kafka_partition",
            "kafka_offset",
            F.to_date("event_timestamp").alias("event_date"),
        )
        for k in KINDS
    ]
    return reduce(DataFrame.unionByName, parts)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose values in all columns of `keys` stand there together, null
    matching null."""
    named = keys.select(*[F.col(c).alias(f"_k_{c}") for c in keys.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys.columns])
    return rows.join(named, same, "left_semi")


def refresh_table(
    spark: SparkSession,
    state: str,
    name: str,
    keys: list[str],
    kinds: tuple[EventKind, ...],
    touched: Callable[[EventKind, int, int], DataFrame],
    recompute: Callable[[DataFrame, dict[str, int], dict[str, int]], DataFrame],
    full: Callable[[dict[str, int]], DataFrame],
) -> DataFrame:
    """Bring a table built on the silver tables of `kinds` up to date.

    `touched(kind, after, upto)` gives the keys that events logged in between
    belong to or did before, `recompute(keys, before, now)` the present rows of
    these keys, and `full(now)` the whole table. before and now name the last
    micro-batch of each kind that the table covers and shall cover.
    """
    table = ChangeTable(spark, f"{state}/tables/{name}", keys)
    now = {k.name: last_batch(spark, state, k) for k in kinds}
    before = table.covers
    if before is None:
        table.replace(full(now), now)
    elif before != now:
        moved = [touched(k, before[k.name], now[k.name]) for k in kinds if before[k.name] != now[k.name]]
        # Written first: the keys are read several times.
        changed = write_table(reduce(DataFrame.unionByName, moved).distinct(), new_folder(f"{state}/touched/{name}"))
        table.change(changed, recompute(changed, before, now), now)
    return table.read()


def _days_of(keys: DataFrame) -> list:
    """The distinct days of some keys; there are as many as the log spans."""
    return [r.activity_date for r in keys.select("activity_date").distinct().collect()]


def refresh_chest_cards(spark: SparkSession, state: str) -> DataFrame:
    """Bring the chest-drop table up to date and return it. The drops of a chest
    change only with its winner, and the newest logged winner is the current
    one, so the silver table isn't read at all."""

    def changed(after: int, upto: int) -> DataFrame:
        return logged_winners(spark, state, CHESTS, after, upto)

    return refresh_table(
        spark,
        state,
        "chest_cards",
        ["event_id"],
        (CHESTS,),
        lambda kind, after, upto: changed(after, upto).select("event_id"),
        lambda keys, before, now: chest_cards(changed(before[CHESTS.name], now[CHESTS.name])).select(*CHEST_CARD_COLUMNS),
        lambda now: chest_cards(silver_as_of(spark, state, CHESTS, now[CHESTS.name])).select(*CHEST_CARD_COLUMNS),
    )


def refresh_first_purchases(spark: SparkSession, state: str) -> DataFrame:
    """Bring the numbered purchases up to date and return them as
    derive_first_purchase does.

    The table numbers purchases within each player's hour of sending. What a
    player sent in earlier hours is added when the table is read, from the
    number of purchases in each hour. A purchase that lands late, or a newer
    copy that moves one, therefore changes its own hour only, although all
    purchases behind it get new numbers.
    """
    bucket = ["player_id", "sent_hour"]
    columns = ["event_id", "player_id", "is_first_purchase", *ORDER_KEYS]
    hour = F.date_trunc("hour", "kafka_ingested_at").cast("timestamp_ntz")

    def numbered(purchases: DataFrame) -> DataFrame:
        order = Window.partitionBy(*bucket).orderBy(*[F.col(c).asc_nulls_last() for c in ORDER_KEYS])
        rows = purchases.select(*columns).withColumn("sent_hour", hour)
        return rows.withColumn("number_in_hour", F.row_number().over(order))

    def renumbered(keys: DataFrame, before: dict[str, int], now: dict[str, int]) -> DataFrame:
        changed = logged_winners(spark, state, PURCHASES, before[PURCHASES.name], now[PURCHASES.name]).select(*columns)
        old = semi_join(ChangeTable(spark, f"{state}/tables/first_purchases", bucket).read(), keys).select(*columns)
        ids = changed.select(F.col("event_id").alias("_id"))
        stayed = old.join(ids, F.col("event_id").eqNullSafe(F.col("_id")), "left_anti")
        return numbered(stayed.unionByName(changed))

    table = refresh_table(
        spark,
        state,
        "first_purchases",
        bucket,
        (PURCHASES,),
        lambda kind, after, upto: touched_keys(spark, state, kind, after, upto).select(*bucket),
        renumbered,
        lambda now: numbered(silver_as_of(spark, state, PURCHASES, now[PURCHASES.name])),
    )
    return compare_first_purchase(numbers_across_buckets(table, "player_id", "sent_hour", "number_in_hour", "purchase_number"))


def stream_first_purchase(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep each player's purchases numbered in send order as they arrive."""
    state = state or output_root(spark, "first-purchase-stream")
    refresh_silver(spark, raw_sources_under(spark, root, (PURCHASES,)), state)
    return refresh_first_purchases(spark, state)


def refresh_summary(spark: SparkSession, state: str) -> DataFrame:
    """Bring the player x day summary up to date and return it. Only the rows
    that an event moved into or out of are computed, from the silver rows of
    their days."""

    def on_keys(keys: DataFrame, before: dict[str, int], now: dict[str, int]) -> DataFrame:
        days, rows = _days_of(keys), {}
        for k in KINDS:
            dated = silver_as_of(spark, state, k, now[k.name], days).withColumn("activity_date", F.to_date("event_timestamp"))
            rows[k.name] = semi_join(dated, keys).drop("activity_date")
        return player_days(rows)

    key = ["player_id", "activity_date"]
    return refresh_table(
        spark,
        state,
        "summary",
        key,
        KINDS,
        lambda kind, after, upto: touched_keys(spark, state, kind, after, upto).select(*key),
        on_keys,
        lambda now: player_days({k.name: silver_as_of(spark, state, k, now[k.name]) for k in KINDS}),
    )


def refresh_card_economy(spark: SparkSession, state: str) -> DataFrame:
    """Bring the card economy mart up to date and return it, day by day: a day
    has one row for each card at most, however many events it has."""

    def economy(now: dict[str, int], days: list | None) -> DataFrame:
        upgrades, trades, chests = (silver_as_of(spark, state, k, now[k.name], days) for k in (UPGRADES, TRADES, CHESTS))
        return gold.card_economy(upgrades, trades, chest_cards(chests))

    return refresh_table(
        spark,
        state,
        "card_economy",
        ["activity_date"],
        (UPGRADES, TRADES, CHESTS),
        lambda kind, after, upto: touched_keys(spark, state, kind, after, upto).select("activity_date"),
        lambda keys, before, now: economy(now, _days_of(keys)),
        lambda now: economy(now, None),
    )


def _refresh_from_summary(
    spark: SparkSession, state: str, summary: DataFrame, name: str, key: str, build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Bring a table with one row for each value of a summary key up to date,
    from the summary rows of the values that changed."""
    return refresh_table(
        spark,
        state,
        name,
        [key],
        KINDS,
        lambda kind, after, upto: touched_keys(spark, state, kind, after, upto).select(key),
        lambda keys, before, now: build(semi_join(summary, keys)),
        lambda now: build(summary),
    )


def refresh_profiles(spark: SparkSession, state: str, summary: DataFrame) -> DataFrame:
    """Bring the player profiles up to date and return them."""
    return _refresh_from_summary(spark, state, summary, "player_profiles", "player_id", player_profiles_from_days)


def refresh_marts(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """Bring the five marts up to date and return them by name.

    Daily revenue and the card economy are kept day by day. Retention, lifetime
    value and the spending distribution have a few rows for each day or segment,
    any of which an event may restate; they are written anew from the maintained
    summary and profiles.
    """
    summary = refresh_summary(spark, state)
    daily = _refresh_from_summary(spark, state, summary, "daily_revenue", "activity_date", gold.daily_revenue)
    kept = {"daily_revenue": daily, "card_economy": refresh_card_economy(spark, state)}
    layers = Layers(spark, state).using(days=summary, profiles=refresh_profiles(spark, state, summary), **kept)
    out = new_folder(f"{state}/marts")
    return {name: kept.get(name) or write_table(getattr(layers, name), f"{out}/{name}") for name in GOLD_TABLES}


def stream_chest_cards(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep the chest-drop table current as chest openings arrive."""
    state = state or output_root(spark, "chest-cards-stream")
    refresh_silver(spark, raw_sources_under(spark, root, (CHESTS,)), state)
    return refresh_chest_cards(spark, state)


def stream_profiles(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep player profiles current as events arrive."""
    state = state or output_root(spark, "profiles-stream")
    refresh_silver(spark, raw_sources_under(spark, root), state)
    return refresh_profiles(spark, state, refresh_summary(spark, state))


def stream_marts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Keep the five marts current as events arrive; returns the maintained
    daily revenue mart."""
    state = state or output_root(spark, "marts-stream")
    refresh_silver(spark, raw_sources_under(spark, root), state)
    return refresh_marts(spark, state)["daily_revenue"]
