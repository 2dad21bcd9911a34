"""Layers stored in a folder, and the way from the message log to them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gamelake.functions.events import KINDS
from gamelake.operators.reports import daily_scorecard
from gamelake.plans import catalog, marts, reports
from gamelake.plans.layers import Layers
from gamelake.sources.tables import RAW_SCHEMA, write_table
from gamelake.streaming import ingest, refresh
from tests.conftest import data_dir
from tests.golden import golden_raw, ms, purchase


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_read_the_newest_stored_layers(spark, scratch):
    raw, out = f"{scratch}/raw", f"{scratch}/layers"
    for k, df in zip(KINDS, (golden_raw(spark)[k.name] for k in KINDS)):
        (df.limit(0) if k.name == "trades" else df).write.parquet(f"{raw}/{k.raw_table}")
    catalog.materialize_layers(spark, raw, out)
    first = reports.latest_kpis(spark, out)
    assert rows(first) == rows(reports.latest_kpis(spark, raw))
    assert all("/daily_revenue/" in f for f in first.inputFiles())

    late = spark.createDataFrame([purchase("g7", "p9", ms(31), 7.5, 700, True, offset=70)], RAW_SCHEMA)
    late.write.mode("append").parquet(f"{raw}/raw_gem_purchases")
    counts = {r.table_name: r.row_count for r in catalog.materialize_layers(spark, raw, out).collect()}
    assert (counts["silver_gem_purchases"], counts["silver_player_trades"]) == (5, 0)

    later = spark.newSession()
    assert rows(reports.revenue_trend(later, out)) == rows(reports.revenue_trend(spark, raw))
    assert rows(reports.live_feed(later, out)) == rows(reports.live_feed(spark, raw))
    asked = catalog.run_query(later, out, "SELECT count(*) AS n FROM silver_gem_purchases")
    assert asked.first().n == 5 and any(out in f for f in asked.inputFiles())
    last = catalog.stored_scorecard(later, out).orderBy("activity_date").collect()[-1]
    assert (last.new_players, last.first_time_buyers, last.total_revenue) == (1, 1, Decimal("7.50"))


def test_scorecard_counts_calendar_days(spark):
    day = lambda n: dt.date(2024, 1, n)
    daily = spark.createDataFrame(
        [(day(1), 3, 2, Decimal(10)), (day(7), 2, 1, Decimal(5)), (day(8), 4, 0, Decimal(1))],
        "activity_date date, dau bigint, paying_users bigint, total_revenue decimal(22,2)",
    )
    cohorts = spark.createDataFrame([(day(1), 3), (day(8), 1)], "cohort_date date, cohort_size bigint")
    spending = spark.createDataFrame(
        [(day(1), 1), (day(1), 1), (day(7), 0)], "purchase_date date, first_time_buyers bigint"
    )
    got = [tuple(r)[1:] for r in daily_scorecard(daily, cohorts, spending).orderBy("activity_date").collect()]
    assert got == [
        (3, 3, 0, 2, 2, Decimal(10), Decimal(10), None),
        (2, 0, 2, 1, 0, Decimal(5), Decimal(15), None),
        (4, 1, 3, 0, 0, Decimal(1), Decimal(6), Decimal(-9)),
    ]


def test_the_landed_log_is_a_root_for_every_job(spark, scratch):
    log, out = data_dir("sf0.001"), f"{scratch}/flow"
    daily = rows(catalog.log_to_marts(spark, log, out))
    landed = ingest.landed_tables(spark, out)
    assert landed["trades"].count() > 0
    assert daily == rows(Layers(spark, out, raw=landed).daily_revenue)
    assert rows(marts.daily_revenue(spark, out)) == daily
    assert rows(refresh.stream_marts(spark, out)) == daily
    assert rows(catalog.log_to_marts(spark, log, out)) == daily


def test_chest_cards_need_no_other_table(spark, scratch):
    golden_raw(spark)["chests"].write.parquet(f"{scratch}/raw_chest_openings")
    assert refresh.stream_chest_cards(spark, scratch).count() == 3


def test_an_unfinished_snapshot_does_not_count(spark, scratch):
    root, state = f"{scratch}/raw", f"{scratch}/state"
    for k in KINDS:
        golden_raw(spark)[k.name].write.parquet(f"{root}/{k.raw_table}")
    sources = refresh.raw_sources_under(spark, root)
    want = {name: rows(df) for name, df in refresh.refresh_silver(spark, sources, state).items()}
    for k in KINDS:
        # What a job leaves that died before it marked its snapshot.
        write_table(refresh.maintained_silver(spark, state, k).limit(1), f"{state}/snapshots/{k.silver_table}/died")
    got = refresh.refresh_silver(spark, sources, state, compact_after=1)
    assert {name: rows(df) for name, df in got.items()} == want
