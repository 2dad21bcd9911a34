"""Money over time: gold and gems entering and leaving the game, and how the
revenue of a day grows as purchases land late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.functions.columns import cents, round_ratio
from gamelake.operators.gold import MONEY
from gamelake.operators.silver import dedup_latest

FLOWS = ("gold_earned", "gold_spent", "gems_bought", "gems_earned")


def currency_flow(purchases: DataFrame, upgrades: DataFrame, chests: DataFrame) -> DataFrame:
    """Per UTC day with a purchase, upgrade or chest: gold earned and spent, gems
    bought and earned, and the running totals gold_balance and gems_issued.

    The balance starts at 0 with the first event, so it may be negative. No event
    tells of gems being spent. Events without a time are left out.
    """

    def flows(events: DataFrame, **amounts: str) -> DataFrame:
        sums = [F.sum(F.col(amounts[f]).cast("long")) if f in amounts else F.lit(None).cast("long") for f in FLOWS]
        day = F.to_date("event_timestamp").alias("activity_date")
        dated = events.filter("event_timestamp IS NOT NULL")
        return dated.groupBy(day).agg(*(s.alias(f) for s, f in zip(sums, FLOWS, strict=True)))

    parts = [
        flows(purchases, gems_bought="gem_amount"),
        flows(upgrades, gold_spent="gold_cost"),
        flows(chests, gold_earned="gold_received", gems_earned="gems_received"),
    ]
    totals = [F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in FLOWS]
    days = reduce(DataFrame.unionByName, parts).groupBy("activity_date").agg(*totals)
    # One row a day is left, so a single task can carry the totals along.
    so_far = Window.orderBy("activity_date")
    return days.select(
        "activity_date",
        "gold_earned",
        "gold_spent",
        F.sum(F.col("gold_earned") - F.col("gold_spent")).over(so_far).alias("gold_balance"),
        "gems_bought",
        "gems_earned",
        F.sum(F.col("gems_bought") + F.col("gems_earned")).over(so_far).alias("gems_issued"),
    )


def revenue_changes(copies: DataFrame) -> DataFrame:
    """revenue_date, known_on, change: by how much the revenue of a day changed on
    each day that purchases landed.

    `copies` are typed purchases, one row for each landed copy. The newest copy
    landed on a day replaces the one that counted before, and with it the amount
    and the day it is booked on. Copies without a landing time count from the
    start, and nothing counts before its own day.
    """
    landed = copies.select("*", F.to_date("kafka_ingested_at").alias("landed_on"))
    newest = dedup_latest(landed, ["event_id", "landed_on"])
    booked = F.struct(F.to_date("event_timestamp").alias("revenue_date"), F.col("usd_price").alias("amount"))
    before = F.lag("booked").over(Window.partitionBy("event_id").orderBy(F.asc_nulls_first("landed_on")))
    steps = newest.select("event_id", "landed_on", booked.alias("booked")).withColumn("before", before)
    taken_back = F.struct(F.col("before.revenue_date"), (-F.col("before.amount")).alias("amount"))
    changes = steps.select("landed_on", F.inline(F.array("booked", taken_back)))
    return (
        changes.filter("revenue_date IS NOT NULL AND amount IS NOT NULL")
        .groupBy("revenue_date", F.greatest("revenue_date", "landed_on").alias("known_on"))
        .agg(F.sum("amount").alias("change"))
    )


def revenue_as_known(copies: DataFrame) -> DataFrame:
    """Per day of purchase and every day from then to the last one: the revenue
    known by that day, and its share of the final figure in percent (2 places).

    `copies` are typed purchases, one row for each landed copy.
    """
    dates = copies.groupBy(F.to_date("event_timestamp").alias("revenue_date")).agg(
        F.max(F.to_date("kafka_ingested_at")).alias("landed_on")
    )
    last = F.lit(dates.agg(F.greatest(F.max("revenue_date"), F.max("landed_on"))).first()[0]).cast("date")
    days = F.explode(F.sequence("revenue_date", last)).alias("known_on")
    grid = dates.filter("revenue_date IS NOT NULL").select("revenue_date", days)
    day = Window.partitionBy("revenue_date")
    known = F.coalesce(F.sum("change").over(day.orderBy("known_on")), F.lit(0)).cast(MONEY)
    final = F.coalesce(F.sum("change").over(day), F.lit(0)).cast(MONEY)
    grown = grid.join(revenue_changes(copies), ["revenue_date", "known_on"], "left").select(
        "revenue_date", "known_on", known.alias("known_revenue"), cents(final).alias("_final")
    )
    share = round_ratio(cents("known_revenue") * 100 * F.signum("_final").cast("long"), F.abs("_final"), 2, 22)
    return grown.select("revenue_date", "known_on", "known_revenue", share.alias("known_pct"))
