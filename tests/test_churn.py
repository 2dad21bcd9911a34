"""The churn forecast on players with known habits, made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from gamelake.operators.churn import churn_forecast

CUTOFF = dt.date(2024, 3, 1)


def test_regular_players_are_told_from_those_who_left(spark):
    draw, rows, stopped = random.Random(2), [], {}
    for i in range(300):
        end = draw.choice([-40, -30, -20, -10, 20, 20, 20])  # last day of play, from the cutoff on
        stopped[f"p{i}"] = end < 0
        rows += [(f"p{i}", CUTOFF + dt.timedelta(d), 3) for d in range(-45, end) if draw.random() < 0.5]
    rows += [(None, CUTOFF, 1), ("undated", None, 1), ("new", CUTOFF, 1)]
    days = spark.createDataFrame(rows, "player_id string, activity_date date, events long")
    found = {r.player_id: r.churn_probability for r in churn_forecast(days, CUTOFF).collect()}
    assert set(found) == {p for p, day, _ in rows if p and day and day < CUTOFF}
    assert sum((found[p] > 0.5) == stopped[p] for p in found) > 0.95 * len(found)
    # What happens later changes nothing.
    earlier = {r.player_id: r.churn_probability for r in churn_forecast(days.filter("activity_date < '2024-03-01'"), CUTOFF).collect()}
    assert earlier.keys() == found.keys() and all(abs(earlier[p] - found[p]) < 1e-6 for p in found)


def test_without_a_past_to_learn_from(spark):
    days = spark.createDataFrame([("a", CUTOFF - dt.timedelta(1), 1)], "player_id string, activity_date date, events long")
    assert [tuple(r) for r in churn_forecast(days, CUTOFF).collect()] == [("a", 0.5)]
    assert churn_forecast(days.limit(0), CUTOFF).collect() == []
