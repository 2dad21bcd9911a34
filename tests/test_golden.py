"""Marts of a hand-worked twelve-record input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gamelake.plans.layers import Layers
from tests.golden import golden_raw

D = Decimal


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def layers(spark) -> Layers:
    return Layers(spark, "", raw=golden_raw(spark))


def test_profiles(spark):
    rows = {r.player_id: r for r in layers(spark).profiles.collect()}
    got = {
        p: (r.total_spend_usd, r.total_purchases, r.active_days, r.account_age_days, r.player_segment)
        for p, r in rows.items()
    }
    assert got == {
        "p1": (D("50.98"), 2, 3, 10, "DOLPHIN"),
        "p2": (D("0.99"), 1, 2, 7, "FREE_TO_PLAY"),
        "p3": (D("4.99"), 1, 2, 1, "MINNOW"),
        "p4": (D("0.00"), 0, 2, 30, "FREE_TO_PLAY"),
    }


def test_daily_revenue(spark):
    rows = {r.activity_date: tuple(r)[1:] for r in layers(spark).daily_revenue.collect()}
    assert rows[day(1)] == (3, D("50.98"), 2, 2, D("16.9933"), D("66.67"))
    assert rows[day(2)] == (2, D("5.98"), 2, 2, D("2.9900"), D("100.00"))
    for d in (3, 8, 11, 31):
        assert rows[day(d)] == (1, D("0.00"), 0, 0, D("0.0000"), D("0.00"))
    assert len(rows) == 6


def test_retention(spark):
    rows = {r.cohort_date: tuple(r)[1:] for r in layers(spark).retention_cohorts.collect()}
    third = D("33.33")
    assert rows[day(1)] == (3, 1, 1, 1, 1, third, third, third, third)
    assert rows[day(2)] == (1, 1, 0, 0, 0, D("100.00"), D("0.00"), D("0.00"), D("0.00"))
    assert len(rows) == 2


def test_ltv(spark):
    rows = {r.player_segment: tuple(r)[1:] for r in layers(spark).ltv_by_segment.collect()}
    assert rows["DOLPHIN"] == (1, D("50.98"), D("50.98"), D("50.98"), D("50.98"), D("3.0"), D("2.0"), D("25.49"))
    assert rows["MINNOW"] == (1, D("4.99"), D("4.99"), D("4.99"), D("4.99"), D("2.0"), D("1.0"), D("4.99"))
    assert rows["FREE_TO_PLAY"] == (2, D("0.50"), D("0.50"), D("0.99"), D("0.99"), D("2.0"), D("0.5"), D("0.99"))
    assert "WHALE" not in rows


def test_card_economy(spark):
    rows = {(r.card_id, r.activity_date): tuple(r)[2:] for r in layers(spark).card_economy.collect()}
    assert rows[("A", day(1))] == ("COMMON", 1, 200, 200.0, 1, 1, 3, D("0.333"))
    assert rows[("A", day(8))] == ("COMMON", 1, 100, 100.0, 0, 0, 0, None)
    assert rows[("B", day(11))] == (None, 0, 0, 0.0, 0, 0, 2, D("0.000"))
    assert rows[("C", day(3))] == (None, 0, 0, 0.0, 1, 0, 0, None)
    assert len(rows) == 4


def test_spending_distribution(spark):
    rows = {
        (r.purchase_date, r.player_segment): (
            r.transaction_count,
            r.unique_buyers,
            r.total_revenue,
            r.total_gems_sold,
            r.first_time_buyers,
            r.promo_purchases,
        )
        for r in layers(spark).spending_distribution.collect()
    }
    assert rows == {
        (day(1), "DOLPHIN"): (1, 1, D("49.99"), 6500, 1, 0),
        (day(1), "FREE_TO_PLAY"): (1, 1, D("0.99"), 100, 1, 0),
        (day(2), "DOLPHIN"): (1, 1, D("0.99"), 100, 0, 1),
        (day(2), "MINNOW"): (1, 1, D("4.99"), 500, 1, 0),
    }
