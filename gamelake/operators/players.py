"""How players and their spending develop: segment history, cohort revenue,
concentration of revenue, the mix of platforms and play sessions.

One player may send a large share of all events. Running sums are therefore taken
within a player's day and carried across days, never over all events of a player
in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelake.functions.columns import cents, ntz_to_ms, round_ratio, spend_segment
from gamelake.functions.events import KINDS, PURCHASES
from gamelake.operators.gold import MONEY
from gamelake.operators.silver import all_events


def _earlier(order: Column, *keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _money(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def spend_over_time(purchases: DataFrame) -> DataFrame:
    """player_id, event_timestamp, spend_before, spend_after: what a player has
    spent before and after each moment with purchases. Purchases without a player
    or a time are left out; missing prices add nothing."""
    known = purchases.filter("player_id IS NOT NULL AND event_timestamp IS NOT NULL")
    moments = known.groupBy("player_id", F.to_date("event_timestamp").alias("day"), "event_timestamp").agg(
        _money(F.sum("usd_price")).alias("spend")
    )
    days = moments.groupBy("player_id", "day").agg(F.sum("spend").alias("_day"))
    days = days.select("player_id", "day", _money(F.sum("_day").over(_earlier(F.col("day"), "player_id"))).alias("_earlier"))
    within = _money(F.sum("spend").over(_earlier(F.col("event_timestamp"), "player_id", "day")))
    before = (F.col("_earlier") + F.col("_within")).cast(MONEY)
    return (
        moments.withColumn("_within", within)
        .join(days, ["player_id", "day"])
        .select("player_id", "event_timestamp", before.alias("spend_before"), (before + F.col("spend")).cast(MONEY).alias("spend_after"))
    )


def player_segment_history(days: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row for each unbroken period that a player spent in one segment:
    player_id, valid_from, valid_to, player_segment, spend_at_start.

    The first period starts at the player's first event of any kind, as the
    player x day summary `days` has it; the last one has no end.
    """
    seen = days.filter("player_id IS NOT NULL AND first_ts IS NOT NULL").groupBy("player_id").agg(
        F.min("first_ts").alias("valid_from")
    )
    moments = spend_over_time(purchases).withColumnRenamed("event_timestamp", "valid_from")
    first = seen.join(moments, ["player_id", "valid_from"], "left").withColumn("spend", _money(F.col("spend_after")))
    later = moments.filter(spend_segment("spend_before") != spend_segment("spend_after"))
    later = later.join(seen, ["player_id", "valid_from"], "left_anti").withColumn("spend", F.col("spend_after"))
    columns = ["player_id", "valid_from", "spend"]
    starts = first.select(*columns).unionByName(later.select(*columns))
    # Few rows are left for a player: one for each time the spend crossed a bound.
    next_start = F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("valid_from"))
    return starts.select(
        "player_id",
        "valid_from",
        next_start.alias("valid_to"),
        spend_segment("spend").alias("player_segment"),
        F.col("spend").alias("spend_at_start"),
    )


def cohort_revenue_curve(days: DataFrame) -> DataFrame:
    """Per day of first activity and day since then, up to the last day with any
    event: cohort size, revenue of that day and up to it, and the latter for one
    player (4 places). Days without purchases are included."""
    known = days.filter("player_id IS NOT NULL AND activity_date IS NOT NULL")
    joined = known.groupBy("player_id").agg(F.min("activity_date").alias("cohort_date"))
    sizes = joined.groupBy("cohort_date").agg(F.count("*").alias("cohort_size"))
    last = F.lit(known.agg(F.max("activity_date")).first()[0]).cast("date")
    ages = F.explode(F.sequence(F.lit(0), F.datediff(last, "cohort_date"))).alias("day_number")
    grid = sizes.select("cohort_date", "cohort_size", ages)
    age = F.datediff("activity_date", "cohort_date").alias("day_number")
    spent = known.filter("spend IS NOT NULL").join(joined, "player_id").groupBy("cohort_date", age).agg(F.sum("spend").alias("_spent"))
    total = F.sum("revenue").over(Window.partitionBy("cohort_date").orderBy("day_number"))
    curve = grid.join(spent, ["cohort_date", "day_number"], "left").withColumn("revenue", _money(F.col("_spent")))
    curve = curve.withColumn("cumulative_revenue", total.cast(MONEY))
    per_player = round_ratio(cents("cumulative_revenue"), F.col("cohort_size") * 100, 4, 24).alias("revenue_per_player")
    return curve.select("cohort_date", "day_number", "cohort_size", "revenue", "cumulative_revenue", per_player)


def spend_concentration(profiles: DataFrame, percents: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """Per month in which players first appeared: payers, their revenue and the
    share of it (2 places) that comes from the top percents of payers, rounded
    up to whole players.

    Payers are counted by amount spent first. Where a cut falls among equal
    amounts, only their number matters, so the cuts are exact although no task
    sorts the players of a month.
    """
    payers = profiles.filter("player_id IS NOT NULL AND first_seen_at IS NOT NULL AND total_purchases >= 1")
    month = F.trunc(F.to_date("first_seen_at"), "month").alias("cohort_month")
    amounts = payers.groupBy(month, "total_spend_usd").agg(F.count("*").alias("n"))
    totals = amounts.groupBy("cohort_month").agg(
        F.sum("n").alias("payers"), F.sum(F.col("total_spend_usd") * F.col("n")).cast(MONEY).alias("total_revenue")
    )
    above = F.coalesce(F.sum("n").over(_earlier(F.desc("total_spend_usd"), "cohort_month")), F.lit(0))
    ranked = amounts.withColumn("_above", above).join(totals, "cohort_month")

    def top(percent: int) -> Column:
        cut = F.expr(f"(payers * {percent} + 99) div 100")
        taken = F.least("n", F.greatest(cut - F.col("_above"), F.lit(0)))
        return F.sum(cents("total_spend_usd") * taken).alias(f"_top{percent}")

    sums = ranked.groupBy("cohort_month", "payers", "total_revenue").agg(*map(top, percents))
    shares = [round_ratio(F.col(f"_top{p}") * 100, cents("total_revenue"), 2, 7).alias(f"top{p}_share_pct") for p in percents]
    return sums.select("cohort_month", "payers", "total_revenue", *shares)


def platform_daily_mix(events: dict[str, DataFrame]) -> DataFrame:
    """Per UTC day and platform of the events: active players and revenue, and
    their shares of the day in percent (2 places).

    A player's rows of a day are brought together once. The day counts the
    player at the first platform of these, each platform counts every one, so
    both distinct counts come from one pass.
    """
    rows = all_events(events).select("player_id", "platform", "event_timestamp", F.lit(None).cast(MONEY).alias("price"))
    bought = events[PURCHASES.name].select("player_id", "platform", "event_timestamp", F.col("usd_price").cast(MONEY).alias("price"))
    dated = rows.unionByName(bought).filter("event_timestamp IS NOT NULL")
    day = F.to_date("event_timestamp").alias("activity_date")
    played = dated.groupBy(day, "player_id", "platform").agg(F.sum("price").alias("spend"))
    platforms = played.groupBy("activity_date", "player_id").agg(F.collect_list(F.struct("platform", "spend")).alias("p"))
    placed = platforms.select("activity_date", "player_id", F.posexplode("p").alias("at", "p"))
    mix = placed.groupBy("activity_date", F.col("p.platform").alias("platform")).agg(
        F.count("player_id").alias("active_players"),
        F.count(F.when(F.col("at") == 0, F.col("player_id"))).alias("_counted"),
        _money(F.sum("p.spend")).alias("total_revenue"),
    )
    whole = Window.partitionBy("activity_date")
    players, revenue = F.sum("_counted").over(whole), F.sum(cents("total_revenue")).over(whole)
    return mix.select(
        "activity_date",
        "platform",
        "active_players",
        round_ratio(F.col("active_players") * 100, players, 2, 5).alias("active_share_pct"),
        "total_revenue",
        round_ratio(cents("total_revenue") * 100, revenue, 2, 7).alias("revenue_share_pct"),
    )


def player_sessions(events: dict[str, DataFrame], gap_minutes: int = 30) -> DataFrame:
    """Play sessions: player_id, session_number, started_at, ended_at, events and
    revenue. A session goes on as long as each event comes at most `gap_minutes`
    after the one before. Events without a player or a time are left out.

    Events in the same slot of that length always share a session. So they are
    first added up by slot, and only slots are put in order for each player,
    however many events one sends.
    """
    columns = ["player_id", "event_timestamp"]
    bought = events[PURCHASES.name].select(*columns, F.col("usd_price").cast(MONEY).alias("price"))
    others = [events[k.name].select(*columns, F.lit(None).cast(MONEY).alias("price")) for k in KINDS if k is not PURCHASES]
    known = reduce(DataFrame.unionByName, others, bought).filter("player_id IS NOT NULL AND event_timestamp IS NOT NULL")
    gap = gap_minutes * 60_000
    slots = known.groupBy("player_id", F.floor(ntz_to_ms("event_timestamp") / gap).alias("slot")).agg(
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
        F.count("*").alias("events"),
        F.sum("price").alias("price"),
    )
    in_order = Window.partitionBy("player_id").orderBy("slot")
    pause = ntz_to_ms("first") - F.lag(ntz_to_ms("last")).over(in_order)
    starts = slots.withColumn("_starts", F.when(pause <= gap, 0).otherwise(1))
    numbered = starts.withColumn("session_number", F.sum("_starts").over(in_order))
    return numbered.groupBy("player_id", "session_number").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("events").alias("events"),
        _money(F.sum("price")).alias("revenue"),
    )
