"""Jobs on players, revenue and cards that go beyond the marts. Each takes a
SparkSession and the folder holding the raw tables; jobs that write a table also
take the folder to write it under."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.functions.events import PURCHASES
from gamelake.operators import cards, money, players
from gamelake.operators.churn import churn_forecast as forecast_churn
from gamelake.operators.silver import all_events, extract_typed
from gamelake.plans.layers import Layers
from gamelake.sources.tables import output_root, write_table


def player_segment_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """When each player entered and left each spending segment."""
    layers = Layers(spark, root)
    history = players.player_segment_history(layers.days, layers.purchases)
    return write_table(history, f"{out or output_root(spark)}/player_segment_history")


def player_card_balance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every player's card collection, rebuilt from drops, upgrades and trades."""
    layers = Layers(spark, root)
    balance = cards.player_card_balance(layers.chest_cards, layers.upgrades, layers.trades)
    return write_table(balance, f"{out or output_root(spark)}/player_card_balance")


def cohort_revenue_curve(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per player as each cohort ages, day by day."""
    return players.cohort_revenue_curve(Layers(spark, root).save_days().days)


def spend_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of lifetime revenue from the top payers, by month of first activity."""
    return players.spend_concentration(Layers(spark, root).profiles)


def platform_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Active players and revenue by day and platform, with each one's share."""
    return players.platform_daily_mix(Layers(spark, root).events)


def card_barter_values(spark: SparkSession, root: str) -> DataFrame:
    """What cards are worth relative to each other in completed trades."""
    return cards.card_barter_values(Layers(spark, root).trades)


def churn_forecast(
    spark: SparkSession, root: str, cutoff: dt.date = dt.date(2026, 4, 1), horizon: int = 14
) -> DataFrame:
    """The chance that each player stays away for the days from `cutoff` on."""
    active = all_events(Layers(spark, root).events).withColumn("activity_date", F.to_date("event_timestamp"))
    days = active.groupBy("player_id", "activity_date").agg(F.count("*").alias("events")).checkpoint()
    return forecast_churn(days, cutoff, horizon)


def player_sessions(spark: SparkSession, root: str, gap_minutes: int = 30, out: str | None = None) -> DataFrame:
    """Play sessions of every player, rebuilt from the times of their events."""
    sessions = players.player_sessions(Layers(spark, root).events, gap_minutes)
    return write_table(sessions, f"{out or output_root(spark)}/player_sessions")


def card_level_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades that reached each level of each card, and the gold it took."""
    return cards.card_level_ladder(Layers(spark, root).upgrades)


def currency_flow(spark: SparkSession, root: str) -> DataFrame:
    """Gold and gems entering and leaving the game by day, with running totals."""
    layers = Layers(spark, root)
    return money.currency_flow(layers.purchases, layers.upgrades, layers.chests)


def revenue_as_known(spark: SparkSession, root: str) -> DataFrame:
    """How the revenue of each day grew as late purchases and corrections landed."""
    return money.revenue_as_known(extract_typed(Layers(spark, root).raw[PURCHASES.name], PURCHASES))
