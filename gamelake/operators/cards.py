"""What cards players hold, and what cards are worth to them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def player_card_balance(chest_cards: DataFrame, upgrades: DataFrame, trades: DataFrame) -> DataFrame:
    """Per player and card: cards dropped, consumed by upgrades, got and given in
    completed trades, what that leaves, and the highest level reached.

    Every event posts entries to one ledger, a trade one for each side and card.
    The ledger is summed once; nothing is joined.
    """

    def entry(player: Column | str, card: Column | str, **amounts: Column | str) -> Column:
        columns = ("cards_dropped", "cards_consumed", "cards_got", "cards_given", "highest_level")
        value = lambda name: F.col(amounts[name]) if name in amounts else F.lit(None)
        filled = [value(name).cast("int" if name == "highest_level" else "long").alias(name) for name in columns]
        return F.struct(F.col(player).alias("player_id"), F.col(card).alias("card_id"), *filled)

    offered, requested = ("offered_card_id", "offered_card_quantity"), ("requested_card_id", "requested_card_quantity")
    sides = [
        entry("player_id", offered[0], cards_given=offered[1]),
        entry("player_id", requested[0], cards_got=requested[1]),
        entry("counterparty_player_id", offered[0], cards_got=offered[1]),
        entry("counterparty_player_id", requested[0], cards_given=requested[1]),
    ]
    ledger = (
        chest_cards.select(entry("player_id", "card_id", cards_dropped="quantity").alias("e"))
        .union(upgrades.select(entry("player_id", "card_id", cards_consumed="cards_consumed", highest_level="new_level").alias("e")))
        .union(trades.filter("trade_status = 'COMPLETED'").select(F.explode(F.array(*sides)).alias("e")))
        .select("e.*")
        .filter("player_id IS NOT NULL AND card_id IS NOT NULL")
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    sums = ledger.groupBy("player_id", "card_id").agg(
        *map(total, ("cards_dropped", "cards_consumed", "cards_got", "cards_given")), F.max("highest_level").alias("highest_level")
    )
    net = F.expr("cards_dropped + cards_got - cards_consumed - cards_given").alias("net_cards")
    return sums.select("player_id", "card_id", "cards_dropped", "cards_consumed", "cards_got", "cards_given", net, "highest_level")


def fit_values(pairs: pd.DataFrame) -> pd.DataFrame:
    """Values for which trades are as even as possible, from one row for each
    pair of cards: a, b, n (trades) and gap (sum of the logarithms by which one
    a is worth more than one b). Each group of linked cards has the geometric
    mean 1."""
    cards = np.unique(pairs[["a", "b"]].to_numpy(dtype=object).astype(str))
    a, b = np.searchsorted(cards, pairs["a"].astype(str)), np.searchsorted(cards, pairs["b"].astype(str))
    n, gap, size = pairs["n"].to_numpy(float), pairs["gap"].to_numpy(float), len(cards)
    links, wanted, trades = np.zeros((size, size)), np.zeros(size), np.zeros(size, dtype=np.int64)
    for at, other, sign in ((a, b, 1), (b, a, -1)):
        np.add.at(links, (at, at), n)
        np.add.at(links, (at, other), -n)
        np.add.at(wanted, at, sign * gap)
        np.add.at(trades, at, pairs["n"].to_numpy(np.int64))
    # The solution of least length has the mean 0 in every group of linked cards.
    logs = np.linalg.lstsq(links, wanted, rcond=1e-12)[0]
    return pd.DataFrame({"card_id": cards, "relative_value": np.exp(logs), "trades": trades})


def card_barter_values(trades: DataFrame) -> DataFrame:
    """Per card its relative_value and the completed trades it was part of.

    A completed trade says that both sides are worth the same. The values are
    those that contradict all trades least, by the squared difference of the
    logarithms. Spark sums the trades up to one row for each pair of cards; the
    equations over these, as many as the catalogue has cards, are solved in one
    step.
    """
    known = trades.filter(
        "trade_status = 'COMPLETED' AND offered_card_id != requested_card_id"
        " AND offered_card_quantity >= 1 AND requested_card_quantity >= 1"
    )
    gap = F.log("requested_card_quantity") - F.log("offered_card_quantity")
    swapped = F.col("offered_card_id") > F.col("requested_card_id")
    pairs = known.groupBy(
        F.least("offered_card_id", "requested_card_id").alias("a"), F.greatest("offered_card_id", "requested_card_id").alias("b")
    ).agg(F.count("*").alias("n"), F.sum(F.when(swapped, -gap).otherwise(gap)).alias("gap"))
    whole = pairs.withColumn("_all", F.lit(1)).groupBy("_all")
    return whole.applyInPandas(fit_values, "card_id string, relative_value double, trades long")


def card_level_ladder(upgrades: DataFrame) -> DataFrame:
    """Per card, rarity and level: upgrades that reached exactly this level, the
    gold spent on them, and the gold spent up to this level.

    Upgrades without a level have a row of their own, which has no place on the
    ladder and so no gold up to it.
    """
    rungs = upgrades.groupBy("card_id", "card_rarity", F.col("new_level").alias("level")).agg(
        F.count("*").alias("upgrades"), F.coalesce(F.sum(F.col("gold_cost").cast("long")), F.lit(0)).alias("gold_spent")
    )
    below = Window.partitionBy("card_id", "card_rarity").orderBy(F.asc_nulls_last("level"))
    return rungs.withColumn("gold_spent_to_level", F.when(F.col("level").isNotNull(), F.sum("gold_spent").over(below)))
