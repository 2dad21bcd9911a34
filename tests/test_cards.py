"""Card balances and barter values on hand-worked trades, which are made up."""

from __future__ import annotations

import math

import pytest

from gamelake.operators import cards

TRADE = (
    "player_id string, counterparty_player_id string, trade_status string, offered_card_id string,"
    " offered_card_quantity int, requested_card_id string, requested_card_quantity int"
)


def test_a_trade_posts_to_both_players(spark):
    drops = spark.createDataFrame([("ann", "ogre", 5), ("ann", "ogre", 2), (None, "ogre", 9), ("bob", None, 1)], "player_id string, card_id string, quantity int")
    upgrades = spark.createDataFrame(
        [("ann", "ogre", 3, 4), ("ann", "ogre", 1, 2), ("bob", "imp", None, 7)],
        "player_id string, card_id string, cards_consumed int, new_level int",
    )
    trades = spark.createDataFrame(
        [
            ("ann", "bob", "COMPLETED", "ogre", 2, "imp", 6),
            ("ann", None, "COMPLETED", "ogre", 1, "imp", 1),
            ("bob", "bob", "COMPLETED", "imp", 4, "imp", 3),
            ("ann", "bob", "EXPIRED", "ogre", 50, "imp", 50),
        ],
        TRADE,
    )
    found = {(r.player_id, r.card_id): tuple(r)[2:] for r in cards.player_card_balance(drops, upgrades, trades).collect()}
    # dropped, consumed, got, given, net, highest level
    assert found == {
        ("ann", "ogre"): (7, 4, 0, 3, 0, 4),
        ("ann", "imp"): (0, 0, 7, 0, 7, None),
        ("bob", "ogre"): (0, 0, 2, 0, 2, None),
        ("bob", "imp"): (0, 0, 7, 13, -6, 7),
    }


def test_values_balance_all_trades(spark):
    done = lambda a, n, b, m: ("ann", None, "COMPLETED", a, n, b, m)
    rows = [done("imp", 8, "ogre", 2), done("ogre", 1, "imp", 4), done("elf", 3, "orc", 27), done("imp", 1, "imp", 9), done("elf", 0, "orc", 5)]
    rows.append(("ann", None, "POSTED", "elf", 1, "imp", 1))
    found = {r.card_id: (r.relative_value, r.trades) for r in cards.card_barter_values(spark.createDataFrame(rows, TRADE)).collect()}
    assert {c: n for c, (_, n) in found.items()} == {"imp": 2, "ogre": 2, "elf": 1, "orc": 1}
    expected = {"imp": 0.5, "ogre": 2.0, "elf": 3.0, "orc": 1 / 3}
    assert all(found[c][0] == pytest.approx(v) for c, v in expected.items())
    # Trades that contradict each other: the triangle's error of ln 8 is spread over its sides.
    rows = [done("a", 1, "b", 2), done("b", 1, "c", 2), done("c", 1, "a", 2)]
    found = {r.card_id: r.relative_value for r in cards.card_barter_values(spark.createDataFrame(rows, TRADE)).collect()}
    assert all(math.isclose(v, 1, abs_tol=1e-9) for v in found.values()) and len(found) == 3
    assert cards.card_barter_values(spark.createDataFrame([], TRADE)).collect() == []


def test_ladder_adds_up_the_gold(spark):
    rows = [("imp", "RARE", 2, 10), ("imp", "RARE", 2, None), ("imp", "RARE", 5, 70), ("imp", "EPIC", 5, 1), ("imp", "RARE", None, 9), (None, None, None, None)]
    upgrades = spark.createDataFrame(rows, "card_id string, card_rarity string, new_level int, gold_cost int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in cards.card_level_ladder(upgrades).collect()}
    assert found == {
        ("imp", "RARE", 2): (2, 10, 10),
        ("imp", "RARE", 5): (1, 70, 80),
        ("imp", "EPIC", 5): (1, 1, 1),
        ("imp", "RARE", None): (1, 9, None),
        (None, None, None): (1, 0, None),
    }
