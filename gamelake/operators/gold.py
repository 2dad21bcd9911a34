"""Gold layer: the five business marts.

Each mart aggregates before it joins, so joins see at most one row per key
of the mart's grain; hot players and hot cards are absorbed by the partial
(map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions.columns import cents, money_from_cents, round_ratio, spend_segment

RETENTION_DAYS = (1, 7, 10, 30)

MONEY = T.DecimalType(22, 2)


def _zero_money():
    return F.lit(0).cast(MONEY)


def _dau_agg():
    return F.count_if(F.col("player_id").isNotNull()).cast(T.LongType()).alias("dau")


def _purchase_aggs():
    return [
        F.sum("spend").alias("_revenue"),
        F.sum("purchases").alias("_transactions"),
        F.count_if(F.col("player_id").isNotNull() & (F.col("purchases") > 0)).alias("_payers"),
    ]


def _dated(days: DataFrame) -> DataFrame:
    return days.filter(F.col("activity_date").isNotNull())


def daily_active_users(days: DataFrame) -> DataFrame:
    """dau per activity_date: distinct non-null acting players of the day
    (each summary row is one player's day)."""
    return _dated(days).groupBy("activity_date").agg(_dau_agg()).filter(F.col("dau") > 0)


def daily_purchases(days: DataFrame) -> DataFrame:
    """Per purchase day: revenue, transactions and distinct paying players."""
    return (
        _dated(days)
        .groupBy("activity_date")
        .agg(*_purchase_aggs())
        .filter(F.col("_transactions") > 0)
        .select(
            F.col("activity_date").alias("revenue_date"),
            F.col("_revenue").cast(MONEY).alias("total_revenue"),
            F.col("_transactions").cast(T.LongType()).alias("total_transactions"),
            F.col("_payers").cast(T.LongType()).alias("paying_users"),
        )
    )


def daily_revenue(days: DataFrame) -> DataFrame:
    """Per UTC day with activity: dau, revenue, transactions, payers, ARPDAU
    (4 places) and payer conversion in percent (2 places), half-up.

    Active users and purchases come from one aggregation of the player x
    day summary; purchases of a null player count in revenue and
    transactions only.
    """
    g = _dated(days).groupBy("activity_date").agg(_dau_agg(), *_purchase_aggs()).filter(F.col("dau") > 0)
    revenue = F.coalesce(F.col("_revenue"), _zero_money())
    payers = F.col("_payers").cast(T.LongType())
    arpdau = round_ratio(cents(revenue), F.col("dau") * 100, 4, 24)
    conversion = round_ratio(payers * 100, F.col("dau"), 2, 7)
    return g.select(
        "activity_date",
        "dau",
        revenue.cast(MONEY).alias("total_revenue"),
        F.coalesce(F.col("_transactions"), F.lit(0)).cast(T.LongType()).alias("total_transactions"),
        payers.alias("paying_users"),
        F.coalesce(arpdau, F.lit(0).cast(T.DecimalType(24, 4))).alias("arpdau"),
        F.coalesce(conversion, F.lit(0).cast(T.DecimalType(7, 2))).alias("conversion_rate_pct"),
    )


def cohort_activity(days: DataFrame) -> DataFrame:
    """Each player's active dates with cohort_date (first active date) and
    days_since_first. Built as aggregate-then-join rather than a window over
    player_id, so a hot player never lands whole in one window partition."""
    active = days.filter(F.col("player_id").isNotNull() & F.col("activity_date").isNotNull()).select(
        "player_id", "activity_date"
    )
    cohorts = active.groupBy("player_id").agg(F.min("activity_date").alias("cohort_date"))
    return active.join(cohorts, "player_id").withColumn(
        "days_since_first", F.datediff("activity_date", "cohort_date")
    )


def retention_cohorts(days: DataFrame, retention_days: Sequence[int] = RETENTION_DAYS) -> DataFrame:
    """Per cohort_date: cohort_size, players active exactly N days later and
    the percentage (2 places, half-up). Young cohorts show 0."""
    act = cohort_activity(days)
    aggs = [F.count_if(F.col("days_since_first") == 0).alias("cohort_size")]
    aggs += [F.count_if(F.col("days_since_first") == n).alias(f"retained_d{n}") for n in retention_days]
    g = act.groupBy("cohort_date").agg(*aggs)
    cols = ["cohort_date", F.col("cohort_size").cast(T.LongType()).alias("cohort_size")]
    cols += [F.col(f"retained_d{n}").cast(T.LongType()).alias(f"retained_d{n}") for n in retention_days]
    cols += [
        round_ratio(F.col(f"retained_d{n}") * 100, F.col("cohort_size"), 2, 5).alias(f"d{n}_retention_pct")
        for n in retention_days
    ]
    return g.select(*cols)


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of an integer column per group, as a double (the mean of
    the two middle values for an even count).

    Values are first counted per (group, value), so a group of a billion
    rows with few distinct values stays small; a running count over the
    sorted distinct values of each group then locates the middle ranks. The
    window streams through sorted rows and spills, so a group with many
    distinct values never has to fit in memory.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = hist.withColumn("_cum", F.sum("_n").over(running)).withColumn("_total", F.sum("_n").over(whole))
    low_rank = F.floor((F.col("_total") - 1) / 2)
    high_rank = F.floor(F.col("_total") / 2)
    return ranked.groupBy(group).agg(
        F.min(F.when(F.col("_cum") > low_rank, F.col(value))).alias("_low"),
        F.min(F.when(F.col("_cum") > high_rank, F.col(value))).alias("_high"),
    ).select(group, ((F.col("_low") + F.col("_high")) / 2).alias("median"))


def ltv_by_segment(profiles: DataFrame) -> DataFrame:
    """Lifetime value per spending segment, non-payers included.

    The median is exact: the median of whole cents is a whole or half cent,
    rounded half-up to cents.
    """
    p = profiles.withColumn("_cents", cents("total_spend_usd"))
    g = p.groupBy("player_segment").agg(
        F.count(F.lit(1)).alias("player_count"),
        F.sum("_cents").alias("_sum_cents"),
        F.max("total_spend_usd").alias("max_ltv"),
        F.sum("active_days").alias("_sum_days"),
        F.sum("total_purchases").alias("_sum_purchases"),
    )
    medians = exact_median(p, "player_segment", "_cents").withColumnRenamed("player_segment", "_segment")
    g = g.join(medians, g.player_segment.eqNullSafe(medians._segment), "left")
    med = F.col("median")
    med_cents = (F.signum(med) * F.floor(F.abs(med) + F.lit(0.5))).cast(T.LongType())
    per_txn = round_ratio(F.col("_sum_cents"), F.col("_sum_purchases") * 100, 2, 22)
    return g.select(
        "player_segment",
        F.col("player_count").cast(T.LongType()).alias("player_count"),
        round_ratio(F.col("_sum_cents"), F.col("player_count") * 100, 2, 22).alias("avg_ltv"),
        money_from_cents(med_cents).alias("median_ltv"),
        F.col("max_ltv").cast(MONEY).alias("max_ltv"),
        money_from_cents(F.col("_sum_cents")).alias("total_revenue"),
        round_ratio(F.col("_sum_days"), F.col("player_count"), 1, 10).alias("avg_active_days"),
        round_ratio(F.col("_sum_purchases"), F.col("player_count"), 1, 10).alias("avg_purchases"),
        F.when(F.col("_sum_purchases") > 0, per_txn).otherwise(_zero_money()).alias("avg_revenue_per_transaction"),
    )


def upgrade_demand(upgrades: DataFrame) -> DataFrame:
    """Per card, day and rarity: upgrade count, gold spent and mean gold."""
    return upgrades.groupBy(
        "card_id", F.to_date("event_timestamp").alias("activity_date"), "card_rarity"
    ).agg(
        F.count(F.lit(1)).alias("upgrade_count"),
        F.sum(F.col("gold_cost").cast(T.LongType())).alias("total_gold_spent"),
        F.avg("gold_cost").alias("avg_gold_cost"),
        F.avg("new_level").alias("avg_level_reached"),
    )


def trade_demand(trades: DataFrame) -> DataFrame:
    """Per requested card and day: requests of any status and completions."""
    return trades.groupBy(
        F.col("requested_card_id").alias("card_id"), F.to_date("event_timestamp").alias("activity_date")
    ).agg(
        F.count(F.lit(1)).alias("trade_demand"),
        F.count_if(F.col("trade_status") == "COMPLETED").alias("trades_completed"),
    )


def chest_supply(cards: DataFrame) -> DataFrame:
    """Per card and day: cards dropped (sum of quantity), whatever the rarity."""
    return cards.groupBy("card_id", F.to_date("event_timestamp").alias("activity_date")).agg(
        F.sum(F.col("quantity").cast(T.LongType())).alias("chest_supply")
    )


def _full_on_card_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on (card_id, activity_date), null keys matching null
    keys, with the keys coalesced."""
    l2 = left.withColumnRenamed("card_id", "_l_card").withColumnRenamed("activity_date", "_l_day")
    cond = F.col("_l_card").eqNullSafe(F.col("card_id")) & F.col("_l_day").eqNullSafe(F.col("activity_date"))
    j = l2.join(right, cond, "full")
    rest = [c for c in j.columns if c not in ("_l_card", "_l_day", "card_id", "activity_date")]
    return j.select(
        F.coalesce("_l_card", "card_id").alias("card_id"),
        F.coalesce("_l_day", "activity_date").alias("activity_date"),
        *rest,
    )


def card_economy(upgrades: DataFrame, trades: DataFrame, cards: DataFrame) -> DataFrame:
    """Per card and UTC day: upgrade demand by rarity, trade requests and
    completions, chest supply and the request-to-supply ratio (3 places).

    Trades and supply are joined first at card-day grain, then each upgrade
    rarity row of the card-day picks them up, so two rarities on one
    card-day repeat its trade and supply values.
    """
    market = _full_on_card_day(trade_demand(trades), chest_supply(cards))
    # The mean level reached is part of upgrade demand but not of the mart.
    j = _full_on_card_day(upgrade_demand(upgrades).drop("avg_level_reached"), market)
    demand = F.coalesce(F.col("trade_demand"), F.lit(0)).cast(T.LongType())
    supply = F.coalesce(F.col("chest_supply"), F.lit(0)).cast(T.LongType())
    return j.select(
        "card_id",
        "activity_date",
        "card_rarity",
        F.coalesce(F.col("upgrade_count"), F.lit(0)).cast(T.LongType()).alias("upgrade_count"),
        F.coalesce(F.col("total_gold_spent"), F.lit(0)).cast(T.LongType()).alias("total_gold_spent"),
        F.coalesce(F.col("avg_gold_cost"), F.lit(0.0)).cast(T.DoubleType()).alias("avg_gold_cost"),
        demand.alias("trade_demand"),
        F.coalesce(F.col("trades_completed"), F.lit(0)).cast(T.LongType()).alias("trades_completed"),
        supply.alias("chest_supply"),
        F.when(supply > 0, round_ratio(demand, supply, 3, 12)).alias("demand_supply_ratio"),
    )


def spending_distribution(days: DataFrame) -> DataFrame:
    """Per purchase day and the buyer's current lifetime segment:
    transactions, buyers, revenue, mean price, gems sold, first-time and
    promoted purchases.

    Each buyer's lifetime spend is a window over that buyer's day rows of
    the player x day summary (at most one row per day), so every past day
    takes the current segment without joining events to profiles.
    """
    buyer = Window.partitionBy("player_id")
    lifetime = F.coalesce(F.sum("spend").over(buyer), F.lit(0)).cast(MONEY)
    rows = (
        days.filter(F.col("player_id").isNotNull())
        .withColumn("player_segment", spend_segment(lifetime))
        .filter(F.col("purchases") > 0)
    )
    return rows.groupBy(F.col("activity_date").alias("purchase_date"), "player_segment").agg(
        F.sum("purchases").cast(T.LongType()).alias("transaction_count"),
        F.count(F.lit(1)).cast(T.LongType()).alias("unique_buyers"),
        F.sum("spend").cast(MONEY).alias("total_revenue"),
        F.try_divide(F.sum(cents("spend")), F.sum("priced") * 100).cast(T.DoubleType()).alias("avg_transaction_value"),
        F.sum("gems").cast(T.LongType()).alias("total_gems_sold"),
        F.sum("first_flags").cast(T.LongType()).alias("first_time_buyers"),
        F.sum("promos").cast(T.LongType()).alias("promo_purchases"),
    )
