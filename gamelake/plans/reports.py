"""Report, quality and rule jobs: each reads the tables under a root folder
and returns its result DataFrame. On a folder with stored layers they read the
stored tables; on a folder with raw tables only, they build what they need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gamelake.operators import quality, reports, rules
from gamelake.plans.layers import Layers, open_layers

# ------------------------------------------------------------------ reports


def latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the newest activity day."""
    return reports.latest_kpis(open_layers(spark, root).daily_revenue)


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, ARPDAU, DAU and payers as a date-ordered series."""
    return reports.revenue_trend(open_layers(spark, root).daily_revenue)


def revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Purchase date x spending segment matrix of revenue."""
    return reports.revenue_by_segment(open_layers(spark, root).spending_distribution)


def retention_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cohort retention by cohort date."""
    return reports.retention_trend(open_layers(spark, root).retention_cohorts)


def latest_cohort(spark: SparkSession, root: str) -> DataFrame:
    """D1, D7 and D30 retention of the newest cohort."""
    return reports.latest_cohort(open_layers(spark, root).retention_cohorts)


def segment_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Spending segments ranked by mean lifetime value."""
    return reports.segment_ranking(open_layers(spark, root).ltv_by_segment)


def profile_sample(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """A repeatable sample of n player profiles."""
    return reports.profile_sample(open_layers(spark, root).profiles, n)


def top_upgraded_cards(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most upgraded cards."""
    return reports.top_upgraded_cards(open_layers(spark, root).card_economy, k)


def top_requested_cards(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k cards most requested in trades."""
    return reports.top_requested_cards(open_layers(spark, root).card_economy, k)


def card_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct cards of the card economy mart."""
    return reports.card_list(open_layers(spark, root).card_economy)


def card_ratio_series(spark: SparkSession, root: str, card_id: str | None = None) -> DataFrame:
    """One card's daily request-to-supply ratio (the first card by default)."""
    return reports.card_ratio_series(open_layers(spark, root).card_economy, card_id)


def economy_imbalance(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k card-days with the highest request-to-supply ratio."""
    return reports.economy_imbalance(open_layers(spark, root).card_economy, k)


def live_feed(
    spark: SparkSession, root: str, kinds: Sequence[str] = reports.FEED_KINDS, n: int = 50
) -> DataFrame:
    """The newest n events of the chosen kinds with a one-line summary."""
    return reports.live_feed(open_layers(spark, root).events, kinds, n)


# ------------------------------------------------------------------ quality


def bronze_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw table, tagged by event kind."""
    return quality.bronze_counts(open_layers(spark, root).raw)


def total_events(spark: SparkSession, root: str) -> DataFrame:
    """Total landed raw rows."""
    return quality.total_events(open_layers(spark, root).raw)


def silver_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each deduplicated silver table."""
    return quality.silver_counts(open_layers(spark, root).raw)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the raw, silver and daily revenue tables by layer."""
    layers = open_layers(spark, root)
    return quality.layer_row_counts(layers.raw, layers.daily_revenue)


def dedup_loss_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows, distinct events and removed copies per raw table and day."""
    return quality.dedup_loss_by_day(open_layers(spark, root).raw)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue of the purchases table against the three marts."""
    layers = open_layers(spark, root).save_days()
    return quality.revenue_reconciliation(
        layers.purchases, layers.daily_revenue, layers.ltv_by_segment, layers.spending_distribution
    )


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based DAU estimate per UTC day."""
    return quality.approx_daily_active_users(open_layers(spark, root).events)


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed messages that break the event contract, with their rules."""
    return quality.validate_events(open_layers(spark, root).raw)


# ------------------------------------------------------------------ rules


def raw_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that the landed messages carry, by client version."""
    return quality.raw_field_profile(open_layers(spark, root).raw)


def audit_upgrade_costs(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades checked against the listed costs."""
    layers = open_layers(spark, root)
    return rules.audit_upgrade_costs(layers.upgrades, layers.table("upgrade_costs"))


def audit_gem_prices(spark: SparkSession, root: str) -> DataFrame:
    """Purchases checked against the pack list."""
    layers = open_layers(spark, root)
    return rules.audit_gem_prices(layers.purchases, layers.table("gem_packs"))


def derive_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Purchases numbered per player in send order, against the reported
    first-purchase flag."""
    return rules.derive_first_purchase(open_layers(spark, root).purchases)


def enrich_players(spark: SparkSession, root: str) -> DataFrame:
    """Roster players with arena and declared spending segment."""
    return rules.enrich_players(open_layers(spark, root).table("player_roster"))


def eligible_cards(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue cards unlocked by each roster player."""
    layers = open_layers(spark, root)
    return rules.eligible_cards(layers.table("player_roster"), layers.table("card_catalog"))


def audit_chests(spark: SparkSession, root: str) -> DataFrame:
    """Chest openings checked against their chest type."""
    layers = open_layers(spark, root)
    return rules.audit_chests(layers.chests, layers.table("chest_types"))


def chest_drop_rates(spark: SparkSession, root: str) -> DataFrame:
    """Observed against declared drop rates per chest type and rarity."""
    layers = open_layers(spark, root)
    return rules.chest_drop_rates(layers.chest_cards, layers.table("chest_types"))


def audit_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades checked for counterparty, clans and quantities."""
    layers = open_layers(spark, root)
    return rules.audit_trades(layers.trades, layers.table("player_roster"))


def _audits(layers: Layers) -> dict[str, DataFrame]:
    return {
        "upgrades": rules.audit_upgrade_costs(layers.upgrades, layers.table("upgrade_costs")),
        "prices": rules.audit_gem_prices(layers.purchases, layers.table("gem_packs")),
        "first": rules.derive_first_purchase(layers.purchases),
        "chests": rules.audit_chests(layers.chests, layers.table("chest_types")),
        "trades": rules.audit_trades(layers.trades, layers.table("player_roster")),
    }


def economy_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events checked and failed per economy rule."""
    return rules.economy_audit_summary(_audits(open_layers(spark, root)))


def segment_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Players whose declared segment differs from the observed one."""
    layers = open_layers(spark, root)
    return rules.segment_disagreement(rules.enrich_players(layers.table("player_roster")), layers.profiles)


def card_unlock_audit(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades and trades of cards the player has not unlocked."""
    layers = open_layers(spark, root)
    return rules.card_unlock_audit(
        layers.upgrades, layers.trades, layers.table("player_roster"), layers.table("card_catalog")
    )
