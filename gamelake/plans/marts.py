"""Jobs that build and write the silver tables and the gold marts.

Each job takes a SparkSession and the folder holding the raw tables, writes
its table under `out` (by default a fresh folder under the cluster's shared
folder) and returns the table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.functions.events import CHESTS, PURCHASES, TRADES, UPGRADES, EventKind
from gamelake.operators import gold
from gamelake.operators.silver import silver_columns
from gamelake.plans.layers import Layers
from gamelake.sources.tables import output_root, write_table

CHEST_CARD_COLUMNS = [
    "event_id",
    "event_timestamp",
    "player_id",
    "chest_type",
    "chest_source",
    "card_id",
    "card_rarity",
    "quantity",
]


def _write_by_day(df: DataFrame, path: str, columns: list[str], ts: str = "event_timestamp") -> DataFrame:
    """Write an event table partitioned by the UTC date of its event time."""
    out = write_table(df.withColumn("event_date", F.to_date(ts)), path, partition_by="event_date")
    return out.select(*columns)


def _silver_job(spark: SparkSession, root: str, kind: EventKind, out: str | None) -> DataFrame:
    layers = Layers(spark, root)
    path = f"{out or output_root(spark)}/{kind.silver_table}"
    return _write_by_day(layers.events[kind.name], path, silver_columns(kind))


def silver_gem_purchases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, deduplicated gem purchases; the newest landed copy wins."""
    return _silver_job(spark, root, PURCHASES, out)


def silver_card_upgrades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, deduplicated card upgrades; the newest landed copy wins."""
    return _silver_job(spark, root, UPGRADES, out)


def silver_chest_openings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, deduplicated chest openings with their drops as an array."""
    return _silver_job(spark, root, CHESTS, out)


def silver_player_trades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, deduplicated trade postings and outcomes."""
    return _silver_job(spark, root, TRADES, out)


def silver_chest_cards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per card drop of each deduplicated chest opening."""
    layers = Layers(spark, root)
    path = f"{out or output_root(spark)}/silver_chest_cards"
    return _write_by_day(layers.chest_cards, path, CHEST_CARD_COLUMNS)


def _write_mart(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    return write_table(df, f"{out or output_root(spark)}/{name}").select(*df.columns)


def player_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per acting player: activity, lifetime spend, segment, age."""
    return _write_mart(spark, Layers(spark, root).profiles, "player_profiles", out)


def daily_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per UTC day with activity: DAU, revenue, transactions, payers, ARPDAU
    and payer conversion."""
    return _write_mart(spark, Layers(spark, root).daily_revenue, "daily_revenue", out)


def retention_cohorts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per first-activity cohort day: size and exact-day D1/D7/D10/D30
    retention."""
    return _write_mart(spark, Layers(spark, root).retention_cohorts, "retention_cohorts", out)


def ltv_by_segment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lifetime value per spending segment."""
    return _write_mart(spark, Layers(spark, root).ltv_by_segment, "ltv_by_segment", out)


def card_economy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per card and UTC day: upgrade demand, trade demand, chest supply and
    the request-to-supply ratio."""
    return _write_mart(spark, Layers(spark, root).card_economy, "card_economy", out)


def spending_distribution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per purchase day and current buyer segment: transactions, buyers,
    revenue, mean price, gems, first-time and promoted purchases."""
    return _write_mart(spark, Layers(spark, root).spending_distribution, "spending_distribution", out)


# ------------------------------------------------------------------ intermediate marts


def player_days(spark: SparkSession, root: str) -> DataFrame:
    """The player x UTC day activity and purchase summary that DAU, revenue,
    profiles, cohorts and the spending distribution are built from."""
    return Layers(spark, root).days


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct acting players per UTC day."""
    return gold.daily_active_users(Layers(spark, root).days)


def daily_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, transactions and paying players per purchase day."""
    return gold.daily_purchases(Layers(spark, root).days)


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each player's active days with cohort date and days since it."""
    return gold.cohort_activity(Layers(spark, root).days)


def upgrade_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per card, day and rarity: upgrades, gold spent, mean gold and mean
    level reached."""
    return gold.upgrade_demand(Layers(spark, root).upgrades)


def trade_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per requested card and day: trade requests and completions."""
    return gold.trade_demand(Layers(spark, root).trades)


def chest_supply(spark: SparkSession, root: str) -> DataFrame:
    """Per card and day: cards dropped from chests."""
    return gold.chest_supply(Layers(spark, root).chest_cards)
