"""Currency flow and revenue as known, against plain Python over events that are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from gamelake.operators import money

START = dt.datetime(2024, 2, 27)
COPY = (
    "event_id string, event_timestamp timestamp_ntz, usd_price decimal(12,2), kafka_ingested_at timestamp_ntz,"
    " kafka_partition int, kafka_offset bigint"
)


def test_currency_flow_keeps_running_totals(spark):
    day = lambda n: START + dt.timedelta(days=n, hours=5)
    bought = spark.createDataFrame([(day(0), 80), (day(0), None), (None, 999)], "event_timestamp timestamp_ntz, gem_amount int")
    spent = spark.createDataFrame([(day(0), 50), (day(3), 2_000_000_000), (day(3), 2_000_000_000)], "event_timestamp timestamp_ntz, gold_cost int")
    chests = spark.createDataFrame([(day(2), 70, 3), (day(2), None, 4)], "event_timestamp timestamp_ntz, gold_received int, gems_received int")
    found = [tuple(r) for r in money.currency_flow(bought, spent, chests).orderBy("activity_date").collect()]
    assert found == [
        (day(0).date(), 0, 50, -50, 80, 0, 80),
        (day(2).date(), 70, 0, 20, 0, 7, 87),
        (day(3).date(), 0, 4_000_000_000, -3_999_999_980, 0, 0, 87),
    ]
    assert money.currency_flow(*(df.limit(0) for df in (bought, spent, chests))).collect() == []


def test_revenue_as_known_replays_every_day(spark):
    draw, copies = random.Random(4), []
    for offset in range(250):
        time = START + dt.timedelta(days=draw.randrange(5), hours=draw.randrange(24)) if draw.random() < 0.95 else None
        landed = START + dt.timedelta(days=draw.randrange(-1, 9), hours=draw.randrange(4)) if draw.random() < 0.9 else None
        price = draw.choice([None, Decimal("0.99"), Decimal("4.99"), Decimal("99.99")])
        copies.append((draw.choice([None] + [f"e{i}" for i in range(60)]), time, price, landed, draw.randrange(3), offset))

    def known(by: dt.date, on: dt.date) -> Decimal:
        newest = {}
        for event, time, price, landed, *place in copies:
            if landed is None or landed.date() <= by:
                key = (landed or dt.datetime.min, *place)
                newest[event] = max(newest.get(event, (key, time, price)), (key, time, price), key=lambda c: c[0])
        return sum((p for _, t, p in newest.values() if p and t and t.date() == on), Decimal(0))

    times = {c[1].date() for c in copies if c[1]}
    last = max(times | {c[3].date() for c in copies if c[3]})
    expected = set()
    for day in times:
        final = known(last, day)
        for n in range((last - day).days + 1):
            amount = known(day + dt.timedelta(days=n), day)
            share = (100 * amount / final).quantize(Decimal("0.01"), ROUND_HALF_UP) if final else None
            expected.add((day, day + dt.timedelta(days=n), amount, share))
    frame = spark.createDataFrame(copies, COPY)
    found = [tuple(r) for r in money.revenue_as_known(frame.repartition(5)).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert len({r[2] for r in found if r[0] == min(times)}) > 2
    assert money.revenue_as_known(frame.limit(0)).collect() == []
