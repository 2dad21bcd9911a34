"""Report queries on small made-up marts: tie-breaks at the top-k
boundary, empty choices and fixed pivot columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gamelake.operators import reports
from gamelake.plans.layers import Layers
from tests.golden import golden_raw

ECONOMY = (
    "card_id STRING, activity_date DATE, card_rarity STRING, upgrade_count BIGINT, total_gold_spent BIGINT, "
    "avg_gold_cost DOUBLE, trade_demand BIGINT, trades_completed BIGINT, chest_supply BIGINT, "
    "demand_supply_ratio DECIMAL(12,3)"
)


def _economy(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [
        ("b", d1, "RARE", 2, 0, 0.0, 3, 0, 3, Decimal("1.000")),
        ("b", d1, "EPIC", 1, 0, 0.0, 3, 0, 3, Decimal("1.000")),
        ("a", d1, None, 0, 0, 0.0, 1, 0, 1, Decimal("1.000")),
        ("a", d2, "COMMON", 3, 0, 0.0, 0, 0, 0, None),
        ("c", d2, None, 0, 0, 0.0, 2, 1, 2, Decimal("1.000")),
        (None, d2, None, 9, 0, 0.0, 9, 0, 0, None),
    ]
    return spark.createDataFrame(rows, ECONOMY)


def test_top_k_breaks_ties_by_card_id(spark):
    eco = _economy(spark)
    up = [tuple(r) for r in reports.top_upgraded_cards(eco, k=2).collect()]
    assert up == [(1, "a", 3), (2, "b", 3)]
    req = [tuple(r) for r in reports.top_requested_cards(eco, k=5).collect()]
    assert req == [(1, "b", 6), (2, "c", 2), (3, "a", 1)]


def test_economy_imbalance_ties(spark):
    rows = reports.economy_imbalance(_economy(spark), k=3).collect()
    # All ratios tie at 1.000: newest day first, then card id, then rarity with null first.
    assert [(r.rank, r.card_id, r.activity_date.day, r.card_rarity) for r in rows] == [
        (1, "c", 2, None),
        (2, "a", 1, None),
        (3, "b", 1, "EPIC"),
    ]


def test_card_list_and_series(spark):
    eco = _economy(spark)
    assert [r.card_id for r in reports.card_list(eco).collect()] == ["a", "b", "c"]
    series = reports.card_ratio_series(eco).collect()
    assert [(r.activity_date.day, r.card_rarity) for r in series] == [(1, None), (2, "COMMON")]
    assert reports.card_ratio_series(eco, "zzz").count() == 0


def test_live_feed_kinds(spark):
    events = Layers(spark, "", raw=golden_raw(spark)).events
    assert reports.live_feed(events, kinds=[]).count() == 0
    assert reports.live_feed(events, kinds=[]).columns == ["rank", "event_timestamp", "player_id", "event_type", "summary"]
    trades = reports.live_feed(events, kinds=["Trade"], n=5).collect()
    assert [r.summary for r in trades] == ["EXPIRED: offered Z for C", "COMPLETED: offered Z for A"]
    feed = reports.live_feed(events, n=3).collect()
    assert [r.rank for r in feed] == [1, 2, 3]
    assert feed[0].summary == "Opened SILVER chest (BATTLE_REWARD)"
    buys = reports.live_feed(events, kinds=["Gem purchase"]).collect()
    assert "Bought 500 gems for $4.99" in [r.summary for r in buys]


def test_revenue_by_segment_has_all_columns(spark):
    layers = Layers(spark, "", raw=golden_raw(spark))
    rows = reports.revenue_by_segment(layers.spending_distribution).collect()
    assert rows[0].asDict() == {
        "purchase_date": dt.date(2024, 1, 1),
        "WHALE": Decimal("0.00"),
        "DOLPHIN": Decimal("49.99"),
        "MINNOW": Decimal("0.00"),
        "FREE_TO_PLAY": Decimal("0.99"),
    }
