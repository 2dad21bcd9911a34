"""Economy rules applied to the event tables: cost, price, chest and trade
audits, derived first purchases, player arenas and unlocked cards.

The rule values come from the lookup tables (card catalogue, upgrade costs,
chest types, gem packs), not from constants in the code. Lookups are
broadcast only after their row count is checked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.functions.columns import arena_level, declared_segment, round_ratio
from gamelake.functions.events import DROPS_TYPE, RARITIES


def audit_upgrade_costs(upgrades: DataFrame, costs: DataFrame) -> DataFrame:
    """Each upgrade against the listed gold and card cost of its rarity and
    starting level, and whether it raises the level by one."""
    c = (
        costs.select(
            F.col("card_rarity").alias("_rarity"),
            F.col("level").alias("_level"),
            F.col("gold_cost").alias("expected_gold"),
            F.col("cards_required").alias("expected_cards"),
        )
    )
    j = upgrades.join(
        c, (upgrades.card_rarity == c._rarity) & (upgrades.previous_level == c._level), "left"
    )
    return j.select(
        "event_id",
        "card_id",
        "card_rarity",
        "previous_level",
        F.col("expected_gold").cast(T.IntegerType()).alias("expected_gold"),
        F.col("expected_cards").cast(T.IntegerType()).alias("expected_cards"),
        (F.col("gold_cost") == F.col("expected_gold")).alias("gold_ok"),
        (F.col("cards_consumed") == F.col("expected_cards")).alias("cards_ok"),
        (F.col("new_level") == F.col("previous_level") + 1).alias("step_ok"),
    )


def audit_gem_prices(purchases: DataFrame, packs: DataFrame) -> DataFrame:
    """Each purchase against the pack list: known pack, gems and price."""
    p = (
        packs.select(
            F.col("gem_package_id").alias("_pack"),
            F.col("gem_amount").alias("_gems"),
            F.col("usd_price").cast(T.DecimalType(12, 2)).alias("_price"),
        )
    )
    j = purchases.join(p, purchases.gem_package_id == p._pack, "left")
    known = F.col("_pack").isNotNull()
    return j.select(
        "event_id",
        "gem_package_id",
        known.alias("known_pack"),
        F.when(known, F.col("gem_amount") == F.col("_gems")).alias("gems_ok"),
        F.when(known, F.col("usd_price") == F.col("_price")).alias("price_ok"),
    )


def numbers_across_buckets(df: DataFrame, key: str, bucket: str, local: str, name: str) -> DataFrame:
    """Number each key's rows 1, 2, 3 ... over all its buckets, from their
    numbers within one bucket: what earlier buckets hold is added, taken from a
    small table of counts. Null buckets come last."""
    counts = df.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(key).orderBy(F.col(bucket).asc_nulls_last())
    earlier = F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(F.col(key).alias("_k"), F.col(bucket).alias("_b"), earlier.alias("_offset"))
    same = F.col(key).eqNullSafe(F.col("_k")) & F.col(bucket).eqNullSafe(F.col("_b"))
    number = (F.col("_offset") + F.col(local)).cast(T.LongType())
    return df.join(offsets, same).withColumn(name, number).drop("_k", "_b", "_offset")


def numbered_in_order(df: DataFrame, key: str, order: list[str], bucket: Column, name: str) -> DataFrame:
    """Number each key's rows 1, 2, 3 ... by `order` ascending, nulls last.

    A key may hold a large share of all rows, so the rows are not windowed
    by key alone. `bucket` must be monotone in the first order column (for
    example the hour of a timestamp). The result equals row_number over the key
    with every window bounded by one bucket.
    """
    within = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    numbered = df.withColumn("_bucket", bucket).withColumn("_local", F.row_number().over(within))
    return numbers_across_buckets(numbered, key, "_bucket", "_local", name).drop("_bucket", "_local")


def compare_first_purchase(numbered: DataFrame) -> DataFrame:
    """Compare the first purchase by purchase_number with the reported flag."""
    derived = F.col("purchase_number") == 1
    return numbered.select(
        "event_id",
        "player_id",
        "purchase_number",
        derived.alias("derived_first"),
        F.col("is_first_purchase").alias("reported_first"),
        (derived == F.col("is_first_purchase")).alias("agrees"),
    )


def derive_first_purchase(purchases: DataFrame) -> DataFrame:
    """Number each player's purchases in send order (record time, then
    partition, then offset) and compare the derived first purchase with the
    reported flag."""
    order = ["kafka_ingested_at", "kafka_partition", "kafka_offset"]
    hour = F.date_trunc("hour", F.col("kafka_ingested_at"))
    return compare_first_purchase(numbered_in_order(purchases, "player_id", order, hour, "purchase_number"))


def enrich_players(roster: DataFrame) -> DataFrame:
    """Arena from trophies and declared segment from self-declared spend."""
    return roster.select(
        "player_id",
        "trophy_count",
        arena_level("trophy_count").alias("arena_level"),
        "total_spend_usd",
        declared_segment("total_spend_usd").alias("declared_segment"),
    )


MAX_ARENA = 20


def _unlocks_by_arena(catalog: DataFrame) -> DataFrame:
    """(arena_level, card) for every arena at or above the card's unlock
    arena: at most cards x 20 rows, so unlocked cards are an equi-join."""
    return catalog.select(
        F.explode(F.sequence(F.greatest(F.col("arena_unlock"), F.lit(1)), F.lit(MAX_ARENA))).alias("arena_level"),
        "card_id",
        "card_rarity",
        "arena_unlock",
    ).filter(F.col("arena_unlock") <= MAX_ARENA)


def eligible_cards(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every roster player, the catalogue cards unlocked at their arena."""
    players = roster.select("player_id", arena_level("trophy_count").alias("arena_level")).filter(
        F.col("arena_level").isNotNull()
    )
    unlocks = _unlocks_by_arena(catalog)
    return players.join(unlocks, "arena_level").select("player_id", "card_id", "card_rarity", "arena_unlock")


def audit_chests(chests: DataFrame, chest_types: DataFrame) -> DataFrame:
    """Each chest against its type: drop count, gold range, drop quantities
    (1-8 common, else 1-3) and the legendary flag; one flag per rule."""
    t = (
        chest_types.select(
            F.col("chest_type").alias("_type"),
            F.col("gold_min").alias("_gmin"),
            F.col("gold_max").alias("_gmax"),
            F.col("drops").alias("_drops"),
        )
    )
    j = chests.join(t, chests.chest_type == t._type, "left")
    known = F.col("_type").isNotNull()
    received = F.col("cards_received_raw")
    n_drops = F.when(received.isNotNull(), F.size(received))
    drops = F.coalesce(received, F.array().cast(DROPS_TYPE))  # nothing received breaks no rule on drops
    q_ok = F.forall(
        drops,
        lambda d: F.coalesce(
            F.when(d["card_rarity"] == "COMMON", d["quantity"].between(1, 8)).otherwise(d["quantity"].between(1, 3)),
            F.lit(False),
        ),
    )
    has_legendary = F.exists(drops, lambda d: F.coalesce(d["card_rarity"] == "LEGENDARY", F.lit(False)))
    return j.select(
        "event_id",
        "chest_type",
        known.alias("known_type"),
        F.when(known, n_drops == F.col("_drops")).alias("drop_count_ok"),
        F.when(known, F.col("gold_received").between(F.col("_gmin"), F.col("_gmax"))).alias("gold_ok"),
        q_ok.alias("quantities_ok"),
        (F.col("contained_legendary") == has_legendary).alias("legendary_ok"),
    )


def chest_drop_rates(cards: DataFrame, chest_types: DataFrame) -> DataFrame:
    """Observed share of drops per listed chest type and rarity against the
    declared weight; counts drop rows, not quantity."""
    slots = F.array(*[F.struct(F.lit(r).alias("card_rarity"), F.lit(i + 1).alias("pos")) for i, r in enumerate(RARITIES)])
    grid = chest_types.select("chest_type", "rarity_weights", F.explode(slots).alias("_s")).select(
        "chest_type",
        F.col("_s.card_rarity").alias("card_rarity"),
        F.try_element_at(F.col("rarity_weights"), F.col("_s.pos")).alias("declared_pct"),
    )
    listed = chest_types.select(F.col("chest_type").alias("_t"))
    counts = (
        cards.join(listed, cards.chest_type == listed._t, "left_semi")
        .groupBy("chest_type", "card_rarity")
        .agg(F.count(F.lit(1)).alias("drops"))
    )
    j = grid.join(counts, ["chest_type", "card_rarity"], "left")
    drops = F.coalesce(F.col("drops"), F.lit(0)).cast(T.LongType())
    type_totals = cards.groupBy(F.col("chest_type").alias("_ct")).agg(F.count(F.lit(1)).alias("_type_drops"))
    j = j.join(type_totals, j.chest_type == type_totals._ct, "left")
    type_drops = F.coalesce(F.col("_type_drops"), F.lit(0)).cast(T.LongType())
    return j.select(
        "chest_type",
        "card_rarity",
        drops.alias("drops"),
        type_drops.alias("type_drops"),
        round_ratio(drops * 100, type_drops, 2, 5).alias("observed_pct"),
        F.col("declared_pct").cast(T.IntegerType()).alias("declared_pct"),
    )


def audit_trades(trades: DataFrame, roster: DataFrame) -> DataFrame:
    """Each trade: counterparty present exactly when completed, both sides in
    some clan, quantities 5-50 for common cards, else 1-10."""
    clans = roster.select(F.col("player_id").alias("_pid"), F.col("clan_id").isNotNull().alias("_in_clan"))
    cp = clans.select(F.col("_pid").alias("_cpid"), F.col("_in_clan").alias("_cp_in_clan"))
    # Most trades have no counterparty. Keys of their own keep these from meeting in one task.
    has_cp = F.col("counterparty_player_id").isNotNull()
    cp_key = F.when(has_cp, F.col("counterparty_player_id")).otherwise(F.concat(F.lit("no counterparty "), "event_id"))
    traders = trades.join(clans, trades.player_id == clans._pid, "left").withColumn("_cp_key", cp_key)
    j = traders.join(cp, (F.col("_cp_key") == F.col("_cpid")) & has_cp, "left")
    completed = F.coalesce(F.col("trade_status") == "COMPLETED", F.lit(False))
    trader_ok = F.coalesce(F.col("_in_clan"), F.lit(False))
    cp_ok = F.when(F.col("counterparty_player_id").isNull(), F.lit(True)).otherwise(
        F.coalesce(F.col("_cp_in_clan"), F.lit(False))
    )

    def qty_ok(q: str, r: str) -> Column:
        rule = F.when(F.col(r) == "COMMON", F.col(q).between(5, 50)).otherwise(F.col(q).between(1, 10))
        return F.when(F.col(q).isNull() | F.col(r).isNull(), F.lit(False)).otherwise(rule)

    return j.select(
        "event_id",
        "trade_status",
        (F.col("counterparty_player_id").isNotNull() == completed).alias("counterparty_ok"),
        (trader_ok & cp_ok).alias("clan_ok"),
        (
            qty_ok("offered_card_quantity", "offered_card_rarity")
            & qty_ok("requested_card_quantity", "requested_card_rarity")
        ).alias("quantities_ok"),
    )


AUDIT_RULES = [
    ("upgrade_gold", "upgrades", "gold_ok"),
    ("upgrade_cards", "upgrades", "cards_ok"),
    ("upgrade_step", "upgrades", "step_ok"),
    ("pack_known", "prices", "known_pack"),
    ("pack_gems", "prices", "gems_ok"),
    ("pack_price", "prices", "price_ok"),
    ("first_purchase_flag", "first", "agrees"),
    ("chest_drop_count", "chests", "drop_count_ok"),
    ("chest_gold", "chests", "gold_ok"),
    ("chest_quantities", "chests", "quantities_ok"),
    ("chest_legendary", "chests", "legendary_ok"),
    ("trade_counterparty", "trades", "counterparty_ok"),
    ("trade_clan", "trades", "clan_ok"),
    ("trade_quantities", "trades", "quantities_ok"),
]


def economy_audit_summary(audits: Mapping[str, DataFrame]) -> DataFrame:
    """One line per economy rule: events checked (flag non-null) and failed
    (flag false). Each audit is scanned once for all of its rules."""
    parts = []
    for source, frame in audits.items():
        rules = [(r, f) for r, s, f in AUDIT_RULES if s == source]
        aggs = []
        for rule, flag in rules:
            aggs.append(F.count(F.col(flag)).cast(T.LongType()).alias(f"{rule}__checked"))
            aggs.append(F.count_if(~F.col(flag)).cast(T.LongType()).alias(f"{rule}__failed"))
        wide = frame.agg(*aggs)
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.col(f"{rule}__checked").alias("checked"),
                        F.col(f"{rule}__failed").alias("failed"),
                    )
                    for rule, _ in rules
                ]
            )
        )
        parts.append(wide.select(stack.alias("r")).select("r.rule", "r.checked", "r.failed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_disagreement(enriched: DataFrame, profiles: DataFrame) -> DataFrame:
    """Players whose declared segment differs from the one their purchases
    give."""
    d = enriched.select("player_id", "declared_segment", F.col("total_spend_usd").alias("declared_spend"))
    o = profiles.filter(F.col("player_id").isNotNull()).select(
        "player_id", F.col("player_segment").alias("observed_segment"), F.col("total_spend_usd").alias("observed_spend")
    )
    return (
        d.join(o, "player_id")
        .filter(~F.col("declared_segment").eqNullSafe(F.col("observed_segment")))
        .select("player_id", "declared_segment", "observed_segment", "declared_spend", "observed_spend")
    )


def card_unlock_audit(
    upgrades: DataFrame, trades: DataFrame, roster: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Upgrades and trades of a card the acting player has not unlocked at
    their arena, or of a card missing from the catalogue."""
    used = (
        upgrades.select("event_id", "card_id", F.lit("upgrade").alias("event_kind"), "player_id")
        .unionByName(
            trades.select(
                "event_id", F.col("offered_card_id").alias("card_id"), F.lit("trade").alias("event_kind"), "player_id"
            )
        )
        .unionByName(
            trades.select(
                "event_id",
                F.col("requested_card_id").alias("card_id"),
                F.lit("trade").alias("event_kind"),
                "player_id",
            )
        )
    )
    arenas = roster.select(F.col("player_id").alias("_pid"), arena_level("trophy_count").alias("arena_level")).filter(
        F.col("arena_level").isNotNull()
    )
    cards = catalog.select(F.col("card_id").alias("_cid"), "arena_unlock")
    j = used.join(arenas, used.player_id == arenas._pid).join(cards, F.col("card_id") == F.col("_cid"), "left")
    locked = F.col("arena_unlock").isNull() | (F.col("arena_unlock") > F.col("arena_level"))
    return (
        j.filter(locked)
        .select("event_id", "card_id", "event_kind", "player_id", "arena_level", "arena_unlock")
        .dropDuplicates(["event_id", "card_id", "event_kind"])
    )
