"""A twelve-record set of raw rows whose marts were worked out by hand.

All players, events and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from gamelake.sources.tables import RAW_SCHEMA


def ms(day: int, hh: int = 12, mm: int = 0) -> int:
    t = dt.datetime(2024, 1, day, hh, mm, tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def _header(eid: str, player: str, when: int) -> dict:
    return {
        "event_id": eid,
        "event_timestamp": when,
        "player_id": player,
        "session_id": "s-" + eid,
        "platform": "IOS",
        "app_version": "1.0.0",
    }


def _row(topic: str, content: dict, create: int, offset: int) -> tuple[str, str]:
    meta = {"CreateTime": create, "offset": offset, "partition": 0, "topic": topic}
    return json.dumps(content), json.dumps(meta)


def purchase(eid, player, when, price, gems, first, promo=None, create=None, offset=0):
    c = _header(eid, player, when) | {
        "gem_package_id": f"gems_{gems}",
        "gem_amount": gems,
        "usd_price": price,
        "payment_method": "PAYPAL",
        "is_first_purchase": first,
        "promotion_id": promo,
    }
    return _row("game.events.gem_purchases", c, create or when, offset)


def upgrade(eid, player, when, card, rarity, gold, offset=0, create=None):
    c = _header(eid, player, when) | {
        "card_id": card,
        "card_rarity": rarity,
        "previous_level": 3,
        "new_level": 4,
        "gold_cost": gold,
        "cards_consumed": 9,
        "upgrade_source": "MANUAL",
    }
    return _row("game.events.card_upgrades", c, create or when, offset)


def chest(eid, player, when, drops, offset=0, create=None):
    c = _header(eid, player, when) | {
        "chest_type": "SILVER",
        "chest_source": "BATTLE_REWARD",
        "cards_received": [{"card_id": a, "card_rarity": r, "quantity": q} for a, r, q in drops],
        "gold_received": 100,
        "gems_received": 0,
        "contained_legendary": False,
        "queue_position": None,
    }
    return _row("game.events.chest_openings", c, create or when, offset)


def trade(eid, player, when, requested, status, counterparty=None, offset=0):
    c = _header(eid, player, when) | {
        "trade_id": "t-" + eid,
        "trade_type": "CLAN_TRADE",
        "offered_card_id": "Z",
        "offered_card_rarity": "COMMON",
        "offered_card_quantity": 10,
        "requested_card_id": requested,
        "requested_card_rarity": "COMMON",
        "requested_card_quantity": 10,
        "trade_status": status,
        "counterparty_player_id": counterparty,
        "trade_token_used": False,
    }
    return _row("game.events.player_trades", c, when, offset)


def corrections(spark: SparkSession) -> dict[str, DataFrame]:
    """Later copies that move events to other days or players."""
    late = ms(20)
    return {
        "purchases": spark.createDataFrame(
            [purchase("g2", "p1", ms(5), 1.9900000095367432, 200, False, create=late, offset=10)], RAW_SCHEMA
        ),
        "upgrades": spark.createDataFrame(
            [upgrade("u1", "p2", ms(1), "A", "COMMON", 100, offset=10, create=late)], RAW_SCHEMA
        ),
        "chests": spark.createDataFrame([chest("c3", "p2", ms(11), [("B", "LEGENDARY", 2)], 10, create=late)], RAW_SCHEMA),
        "trades": spark.createDataFrame([], RAW_SCHEMA),
    }


def golden_raw(spark: SparkSession) -> dict[str, DataFrame]:
    purchases = [
        purchase("g1", "p1", ms(1, 23, 59), 99.98999786376953, 14000, True, create=1000, offset=0),
        purchase("g1", "p1", ms(1, 23, 59), 49.9900016784668, 6500, True, create=2000, offset=1),
        purchase("g2", "p1", ms(2, 0, 1), 0.9900000095367432, 100, False, promo="promo", offset=2),
        purchase("g3", "p2", ms(1), 0.9900000095367432, 100, True, offset=3),
        purchase("g4", "p3", ms(2), 4.989999771118164, 500, True, offset=4),
    ]
    upgrades = [upgrade("u1", "p2", ms(8), "A", "COMMON", 100, 0), upgrade("u2", "p4", ms(1), "A", "COMMON", 200, 1)]
    chests = [
        chest("c1", "p4", ms(1), [("A", "COMMON", 2), ("A", "RARE", 1)], 0),
        chest("c2", "p4", ms(31), [], 1),
        chest("c3", "p1", ms(11), [("B", "LEGENDARY", 2)], 2),
    ]
    trades = [trade("t1", "p2", ms(1), "A", "COMPLETED", "p3", 0), trade("t2", "p3", ms(3), "C", "EXPIRED", None, 1)]
    return {
        "purchases": spark.createDataFrame(purchases, RAW_SCHEMA),
        "upgrades": spark.createDataFrame(upgrades, RAW_SCHEMA),
        "chests": spark.createDataFrame(chests, RAW_SCHEMA),
        "trades": spark.createDataFrame(trades, RAW_SCHEMA),
    }
