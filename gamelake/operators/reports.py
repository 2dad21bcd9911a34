"""Report queries over the marts: headline figures, series, pivots, top-k
lists and the live event feed.

Top-k reports sort with a full tie-break and take k rows, which plans as
TakeOrderedAndProject: each task keeps its own k best rows and only those
reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions.events import CHESTS, KINDS, PURCHASES, SEGMENTS, TRADES, UPGRADES

FEED_KINDS = tuple(k.label for k in KINDS)


def _ranked(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered 1..k. The limit runs before the
    numbering, so the window sees k rows in one task, never the input."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w).cast(T.IntegerType()))


def latest_kpis(daily: DataFrame) -> DataFrame:
    """DAU, revenue, ARPDAU and conversion of the newest activity day."""
    return (
        daily.orderBy(F.col("activity_date").desc_nulls_last())
        .limit(1)
        .select("activity_date", "dau", "total_revenue", "arpdau", "conversion_rate_pct")
    )


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Revenue, ARPDAU, DAU and payers by ascending date."""
    return daily.select("activity_date", "total_revenue", "arpdau", "dau", "paying_users").orderBy("activity_date")


def revenue_by_segment(spending: DataFrame) -> DataFrame:
    """Purchase date x segment matrix of revenue; the four segment columns
    always exist and gaps are 0."""
    zero = F.lit(0).cast(T.DecimalType(22, 2))
    piv = spending.groupBy("purchase_date").pivot("player_segment", SEGMENTS).agg(F.sum("total_revenue"))
    return piv.select(
        "purchase_date", *[F.coalesce(F.col(s).cast(T.DecimalType(22, 2)), zero).alias(s) for s in SEGMENTS]
    ).orderBy("purchase_date")


def retention_trend(cohorts: DataFrame) -> DataFrame:
    """Cohort size and retention percentages by ascending cohort date."""
    return cohorts.select(
        "cohort_date",
        "cohort_size",
        "d1_retention_pct",
        "d7_retention_pct",
        "d10_retention_pct",
        "d30_retention_pct",
    ).orderBy("cohort_date")


def latest_cohort(cohorts: DataFrame) -> DataFrame:
    """D1, D7 and D30 retention of the newest cohort."""
    return (
        cohorts.orderBy(F.col("cohort_date").desc_nulls_last())
        .limit(1)
        .select("cohort_date", "d1_retention_pct", "d7_retention_pct", "d30_retention_pct")
    )


def segment_ranking(ltv: DataFrame) -> DataFrame:
    """Segments ranked by mean lifetime value, ties by segment name."""
    order = [F.col("avg_ltv").desc_nulls_last(), F.col("player_segment").asc_nulls_last()]
    w = Window.orderBy(*order)
    return ltv.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("rank_by_ltv"),
        "player_segment",
        "player_count",
        "avg_ltv",
        "median_ltv",
        "total_revenue",
        "avg_revenue_per_transaction",
    ).orderBy("rank_by_ltv")


def profile_sample(profiles: DataFrame, n: int = 1000) -> DataFrame:
    """A repeatable sample: the n profiles with the smallest MD5 of player_id."""
    p = profiles.filter(F.col("player_id").isNotNull()).withColumn("_h", F.md5(F.col("player_id")))
    return (
        p.orderBy("_h", "player_id")
        .limit(n)
        .select("player_id", "total_spend_usd", "active_days", "player_segment")
    )


def _card_totals(economy: DataFrame, measure: str) -> DataFrame:
    return (
        economy.filter(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.sum(measure).cast(T.LongType()).alias(measure))
    )


def top_upgraded_cards(economy: DataFrame, k: int = 10) -> DataFrame:
    """The k cards with the most upgrades over the whole period."""
    t = _card_totals(economy, "upgrade_count")
    return _ranked(t, [F.col("upgrade_count").desc(), F.col("card_id").asc()], k).select(
        "rank", "card_id", "upgrade_count"
    )


def top_requested_cards(economy: DataFrame, k: int = 10) -> DataFrame:
    """The k cards most requested in trades over the whole period."""
    t = _card_totals(economy, "trade_demand")
    return _ranked(t, [F.col("trade_demand").desc(), F.col("card_id").asc()], k).select(
        "rank", "card_id", "trade_demand"
    )


def card_list(economy: DataFrame) -> DataFrame:
    """Distinct non-null card ids, sorted."""
    return economy.select("card_id").filter(F.col("card_id").isNotNull()).distinct().orderBy("card_id")


def card_ratio_series(economy: DataFrame, card_id: str | None = None) -> DataFrame:
    """One card's demand, supply and ratio by date (the first listed card by
    default)."""
    rows = economy.filter(F.col("card_id").isNotNull())
    if card_id is None:
        first = card_list(economy).limit(1).withColumnRenamed("card_id", "_pick")
        rows = rows.join(F.broadcast(first), rows.card_id == first._pick).drop("_pick")
    else:
        rows = rows.filter(F.col("card_id") == F.lit(card_id))
    return rows.select(
        "activity_date", "card_rarity", "trade_demand", "chest_supply", "demand_supply_ratio"
    ).orderBy(F.col("activity_date").asc_nulls_first(), F.col("card_rarity").asc_nulls_first())


def economy_imbalance(economy: DataFrame, k: int = 10) -> DataFrame:
    """The k card-days with the highest request-to-supply ratio."""
    rows = economy.filter(F.col("demand_supply_ratio").isNotNull())
    order = [
        F.col("demand_supply_ratio").desc(),
        F.col("activity_date").desc_nulls_last(),
        F.col("card_id").asc_nulls_last(),
        F.col("card_rarity").asc_nulls_first(),
    ]
    return _ranked(rows, order, k).select(
        "rank", "card_id", "activity_date", "card_rarity", "trade_demand", "chest_supply", "demand_supply_ratio"
    )


def _num(c: str) -> Column:
    return F.col(c).cast(T.StringType())


def feed_rows(events: dict[str, DataFrame], kinds: Sequence[str] = FEED_KINDS) -> DataFrame | None:
    """The chosen kinds' events with kind label and one-line summary; only the
    chosen kinds are read. None when no kind is chosen."""
    summaries = {
        PURCHASES.label: (
            PURCHASES.name,
            F.concat(
                F.lit("Bought "),
                _num("gem_amount"),
                F.lit(" gems for $"),
                _num("usd_price"),
            ),
        ),
        UPGRADES.label: (
            UPGRADES.name,
            F.concat(F.lit("Upgraded "), F.col("card_id"), F.lit(" to level "), _num("new_level")),
        ),
        CHESTS.label: (
            CHESTS.name,
            F.concat(F.lit("Opened "), F.col("chest_type"), F.lit(" chest ("), F.col("chest_source"), F.lit(")")),
        ),
        TRADES.label: (
            TRADES.name,
            F.concat(
                F.col("trade_status"),
                F.lit(": offered "),
                F.col("offered_card_id"),
                F.lit(" for "),
                F.col("requested_card_id"),
            ),
        ),
    }
    parts = []
    for label in FEED_KINDS:
        if label not in kinds:
            continue
        name, summary = summaries[label]
        parts.append(
            events[name].select(
                "event_timestamp", "player_id", F.lit(label).alias("event_type"), summary.alias("summary"), "event_id"
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FEED_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)


def live_feed(events: dict[str, DataFrame], kinds: Sequence[str] = FEED_KINDS, n: int = 50) -> DataFrame:
    """The newest n events of the chosen kinds, ties by event_id."""
    rows = feed_rows(events, kinds)
    if rows is None:
        spark = next(iter(events.values())).sparkSession
        return spark.createDataFrame([], FEED_SCHEMA)
    order = [F.col("event_timestamp").desc_nulls_last(), F.col("event_id").asc_nulls_last()]
    return _ranked(rows, order, n).select("rank", "event_timestamp", "player_id", "event_type", "summary")


def daily_scorecard(daily: DataFrame, cohorts: DataFrame, spending: DataFrame) -> DataFrame:
    """One row for each day of the daily revenue mart: active, new, returning
    and paying players, first-time buyers, revenue, revenue of the last seven
    calendar days and the change against the same weekday a week earlier
    (null if that day has no row)."""
    new = cohorts.select(F.col("cohort_date").alias("activity_date"), F.col("cohort_size").alias("new_players"))
    first = spending.groupBy(F.col("purchase_date").alias("activity_date")).agg(
        F.sum("first_time_buyers").alias("first_time_buyers")
    )
    joined = daily.join(new, "activity_date", "left").join(first, "activity_date", "left")
    # The mart has one row for each calendar day, so one window over it stays small.
    by_day = Window.orderBy(F.unix_date("activity_date"))
    revenue = F.sum("total_revenue")
    money = T.DecimalType(22, 2)
    newcomers = F.coalesce("new_players", F.lit(0)).cast("long")
    return joined.select(
        "activity_date",
        "dau",
        newcomers.alias("new_players"),
        (F.col("dau") - newcomers).alias("returning_players"),
        "paying_users",
        F.coalesce("first_time_buyers", F.lit(0)).cast("long").alias("first_time_buyers"),
        "total_revenue",
        revenue.over(by_day.rangeBetween(-6, 0)).cast(money).alias("revenue_7d"),
        (F.col("total_revenue") - revenue.over(by_day.rangeBetween(-7, -7))).cast(money).alias("revenue_change"),
    )
