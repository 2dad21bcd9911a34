"""Forecast of the players who stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days before the last possible training date at which the past is looked at as well.
STEPS_BACK = (0, 3, 6)
FEATURES = ["away", "recent_days", "week_days", "rate", "missed", "events_log"]


def behaviour(days: DataFrame, at: dt.date, window: int) -> DataFrame:
    """What players had done before a date, from player_id, activity_date and
    events (a row for each day that a player was active). Only the last `window`
    days count, but for the time since the last visit, so that dates with a
    shorter history behind them compare."""
    past = days.filter(F.col("activity_date") < F.lit(at)).withColumn("ago", F.datediff(F.lit(at), "activity_date"))
    recent = F.col("ago") <= window
    seen = past.groupBy("player_id").agg(
        F.least(F.min("ago"), F.lit(2 * window)).cast("double").alias("last"),
        F.least(F.max("ago"), F.lit(window)).cast("double").alias("known"),
        F.count_if(recent).cast("double").alias("recent_days"),
        F.count_if(F.col("ago") <= window // 2).cast("double").alias("week_days"),
        F.coalesce(F.sum(F.when(recent, F.col("events"))), F.lit(0)).alias("events"),
    )
    rate = (F.col("recent_days") + 0.5) / (F.col("known") + 1)
    return seen.select(
        "player_id",
        F.log1p("last").alias("away"),
        "recent_days",
        "week_days",
        rate.alias("rate"),
        (rate * F.col("last")).alias("missed"),
        F.log1p("events").alias("events_log"),
    )


def churn_forecast(days: DataFrame, cutoff: dt.date, horizon: int = 14) -> DataFrame:
    """player_id and churn_probability of every player seen before `cutoff`: the
    chance of no event in the `horizon` days from then on.

    `days` has a row for each player and day of activity: player_id,
    activity_date, events. The model learns from earlier dates, at which it is
    known who came back before the cutoff; nothing later is read. If all or none
    came back, or no date is early enough, that share (or one half) is the
    forecast for everyone.
    """
    known = days.filter(F.col("player_id").isNotNull() & (F.col("activity_date") < F.lit(cutoff)))
    examples = None
    for back in STEPS_BACK:
        at = cutoff - dt.timedelta(days=horizon + back)
        until = F.lit(at + dt.timedelta(days=horizon))
        returned = known.filter((F.col("activity_date") >= F.lit(at)) & (F.col("activity_date") < until)).select("player_id").distinct()
        outcome = behaviour(known, at, horizon).join(returned.withColumn("_back", F.lit(0.0)), "player_id", "left")
        outcome = outcome.withColumn("label", F.coalesce("_back", F.lit(1.0))).drop("_back")
        examples = outcome if examples is None else examples.unionByName(outcome)
    examples = examples.checkpoint()
    seen = examples.agg(F.count("*").alias("n"), F.sum("label").alias("away")).first()
    now = behaviour(known, cutoff, horizon)
    if not seen.n or seen.away in (0, seen.n):
        return now.select("player_id", F.lit(seen.away / seen.n if seen.n else 0.5).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=100).fit(vectors.transform(examples))
    odds = sum((F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return now.select("player_id", (1 / (1 + F.exp(-odds))).alias("churn_probability"))
