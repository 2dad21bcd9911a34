"""Segment history, cohort revenue, concentration and platform mix against plain
Python over small random events, which are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from gamelake.functions.events import KINDS, PURCHASES
from gamelake.operators import players
from gamelake.operators.silver import player_days, player_profiles_from_days

START = dt.datetime(2024, 1, 28)


def made_events(seed: int) -> list[tuple]:
    """player, platform, time and price (None: no purchase) of each event; one
    player has a third of them, some have no player, time or platform."""
    draw, rows = random.Random(seed), []
    for _ in range(400):
        player = draw.choice(["p0"] * 5 + [f"p{i}" for i in range(1, 12)] + [None])
        time = START + dt.timedelta(days=draw.choice([0, 1, 1, 3, 6]), hours=draw.randrange(3))
        price = Decimal(draw.choice(["0.99", "1.00", "49.99", "99.99", "0.01", "0.00"])) if draw.random() < 0.5 else None
        rows.append((player, draw.choice(["IOS", "PC", None]), time if draw.random() < 0.95 else None, price))
    return rows


@pytest.fixture(scope="module")
def made(spark):
    rows = made_events(3)
    schema = "player_id string, platform string, event_timestamp timestamp_ntz, usd_price decimal(12,2)"
    extra = ", 5 as gem_amount, false as is_first_purchase, cast(null as string) as promotion_id"
    frame = lambda part: spark.createDataFrame(part, schema).selectExpr("*", *extra.strip(", ").split(", "))
    none = frame([r for r in rows if r[3] is None])
    events = {k.name: none.limit(0) for k in KINDS} | {"trades": none, PURCHASES.name: frame([r for r in rows if r[3] is not None])}
    return rows, events, player_days(events).checkpoint()


def half_up(number: Decimal, places: int) -> Decimal:
    return number.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def segment(spend: Decimal) -> str:
    return "WHALE" if spend > 500 else "DOLPHIN" if spend > 50 else "MINNOW" if spend > 1 else "FREE_TO_PLAY"


def test_segment_history_follows_the_spend(made):
    rows, events, days = made
    times, expected = defaultdict(dict), []
    for player, _, time, price in rows:
        if player and time:
            times[player][time] = times[player].get(time, Decimal(0)) + (price or 0)
    for player, moments in times.items():
        spend, periods = Decimal(0), []
        for time in sorted(moments):
            spend += moments[time]
            if not periods or periods[-1][1] != segment(spend):
                periods.append((time, segment(spend), spend))
        ends = [p[0] for p in periods[1:]] + [None]
        expected += [(player, time, end, name, spend) for (time, name, spend), end in zip(periods, ends, strict=True)]
    found = [tuple(r) for r in players.player_segment_history(days, events[PURCHASES.name]).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert len(found) > len(times)


def test_cohort_curve_has_every_day(made):
    rows, _, days = made
    first, spent = {}, defaultdict(Decimal)
    known = [(p, t.date(), price or 0) for p, _, t, price in rows if p and t]
    for player, day, _ in known:
        first[player] = min(day, first.get(player, day))
    for player, day, price in known:
        spent[first[player], (day - first[player]).days] += price
    last, expected = max(day for _, day, _ in known), []
    for cohort in set(first.values()):
        size, total = sum(c == cohort for c in first.values()), Decimal(0)
        for age in range((last - cohort).days + 1):
            total += spent[cohort, age]
            expected.append((cohort, age, size, spent[cohort, age], total, half_up(total / size, 4)))
    found = [tuple(r) for r in players.cohort_revenue_curve(days).collect()]
    assert sorted(found) == sorted(expected)


def test_top_payers_are_cut_exactly(made, spark):
    rows, _, days = made
    found = {r.cohort_month: tuple(r)[1:] for r in players.spend_concentration(player_profiles_from_days(days), (1, 10, 30)).collect()}
    first, spent = {}, defaultdict(list)
    for player, _, time, price in rows:
        if player and time:
            first[player] = min(time, first.get(player, time))
        if player and price is not None:
            spent[player].append(price)
    months = defaultdict(list)
    for player, prices in spent.items():
        months[first[player].date().replace(day=1)].append(sum(prices))
    assert set(found) == set(months)
    for month, amounts in months.items():
        amounts.sort(reverse=True)
        shares = [half_up(100 * sum(amounts[: -(-n * len(amounts) // 100)]) / sum(amounts), 2) for n in (1, 10, 30)]
        assert found[month] == (len(amounts), sum(amounts), *shares)


def test_platforms_share_the_day(made):
    rows, events, _ = made
    active, everyone, revenue = defaultdict(set), defaultdict(set), defaultdict(Decimal)
    for player, platform, time, price in rows:
        if time:
            active[time.date(), platform] |= {player} - {None}
            everyone[time.date()] |= {player} - {None}
            revenue[time.date(), platform] += price or 0
    found = {(r.activity_date, r.platform): tuple(r)[2:] for r in players.platform_daily_mix(events).collect()}
    assert set(found) == set(active)
    for (day, platform), who in active.items():
        whole = sum(v for (d, _), v in revenue.items() if d == day)
        share = half_up(Decimal(100 * len(who)) / len(everyone[day]), 2)
        money = revenue[day, platform]
        assert found[day, platform] == (len(who), share, money, half_up(100 * money / whole, 2))


def test_sessions_end_with_a_long_pause(made, spark):
    _, events, _ = made
    draw, rows, now = random.Random(5), [], START - dt.timedelta(days=30_000)
    for _ in range(500):
        now += draw.choice([dt.timedelta(0), dt.timedelta(minutes=29), dt.timedelta(minutes=30), dt.timedelta(minutes=30, milliseconds=1)])
        rows.append((draw.choice(["hot"] * 9 + ["p", None]), None, now, draw.choice([None, Decimal("1.99")])))
    expected = {}
    for player in ("hot", "p"):
        number, last = 0, None
        for _, _, time, price in (r for r in rows if r[0] == player):
            if last is None or time - last > dt.timedelta(minutes=30):
                number += 1
                expected[player, number] = [time, time, 0, Decimal(0)]
            session = expected[player, number]
            session[1:] = time, session[2] + 1, session[3] + (price or 0)
            last = time
    frame = spark.createDataFrame(rows + [("hot", None, None, None)], "player_id string, platform string, event_timestamp timestamp_ntz, usd_price decimal(12,2)")
    played = events | {"trades": frame.filter("usd_price IS NULL"), PURCHASES.name: frame.filter("usd_price IS NOT NULL")}
    found = {(r.player_id, r.session_number): list(r)[2:] for r in players.player_sessions(played).collect()}
    assert found == expected and len(found) > 50


def test_without_events(made):
    _, events, days = made
    none = {k: v.limit(0) for k, v in events.items()}
    assert players.player_segment_history(days.limit(0), none[PURCHASES.name]).collect() == []
    assert players.cohort_revenue_curve(days.limit(0)).collect() == []
    assert players.spend_concentration(player_profiles_from_days(days.limit(0))).collect() == []
    assert players.platform_daily_mix(none).collect() == []
    assert players.player_sessions(none).collect() == []
