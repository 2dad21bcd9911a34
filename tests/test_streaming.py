"""Streaming jobs equal their batch definitions, whatever the split of the
input into batches, its order, replays and restarts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gamelake.functions.events import KINDS
from gamelake.plans.layers import Layers
from gamelake.sources.tables import read_raw
from gamelake.streaming import refresh
from gamelake.streaming.silver_log import compact_silver, silver_as_of, snapshots
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_parts(spark, src_root, dest_root, parts, which, seed):
    """Append the chosen hash buckets of every raw table as separate files,
    in a shuffled order."""
    order = list(which)
    random.Random(seed).shuffle(order)
    for k in KINDS:
        raw = read_raw(spark, src_root, k).withColumn("_b", F.abs(F.hash("record_metadata")) % parts)
        for b in order:
            raw.filter(F.col("_b") == b).drop("_b").write.mode("append").parquet(f"{dest_root}/{k.raw_table}")


def test_silver_stream_equals_batch_across_restart(spark, scratch):
    src = data_dir("odd")
    dest = f"{scratch}/raw"
    state = f"{scratch}/state"
    _write_parts(spark, src, dest, 4, [0, 1], seed=1)
    first = refresh.refresh_silver(spark, refresh.raw_sources_under(spark, dest), state, max_files_per_trigger=1)
    batch = Layers(spark, dest).events
    for k in KINDS:
        assert _rows(first[k.name]) == _rows(batch[k.name]), k.name
    # Late parts arrive, and part 0 is delivered again.
    _write_parts(spark, src, dest, 4, [2, 3, 0], seed=2)
    again = refresh.refresh_silver(spark, refresh.raw_sources_under(spark, dest), state, max_files_per_trigger=2)
    whole = Layers(spark, src).events
    for k in KINDS:
        assert _rows(again[k.name]) == _rows(whole[k.name]), k.name


def test_marts_stream_equals_batch(spark, scratch):
    src = data_dir("odd")
    dest = f"{scratch}/raw"
    _write_parts(spark, src, dest, 3, [2, 0, 1], seed=3)
    daily = refresh.stream_marts(spark, dest, state=f"{scratch}/state")
    assert _rows(daily) == _rows(Layers(spark, src).daily_revenue)
    profiles = refresh.stream_profiles(spark, dest, state=f"{scratch}/state")
    assert _rows(profiles) == _rows(Layers(spark, src).profiles)
    cards = refresh.stream_chest_cards(spark, dest, state=f"{scratch}/state")
    assert _rows(cards) == _rows(Layers(spark, src).chest_cards)


def test_compacted_silver_equals_batch(spark, scratch):
    src = data_dir("odd")
    dest = f"{scratch}/raw"
    state = f"{scratch}/state"
    _write_parts(spark, src, dest, 4, [3, 1], seed=4)
    refresh.refresh_silver(spark, refresh.raw_sources_under(spark, dest), state, max_files_per_trigger=1, compact_after=1)
    _write_parts(spark, src, dest, 4, [0, 2, 1], seed=5)
    events = refresh.refresh_silver(
        spark, refresh.raw_sources_under(spark, dest), state, max_files_per_trigger=1, compact_after=None
    )
    whole = Layers(spark, src).events
    for k in KINDS:
        assert snapshots(spark, state, k), k.name
        assert _rows(events[k.name]) == _rows(whole[k.name]), k.name
        compact_silver(spark, state, k)
        assert _rows(silver_as_of(spark, state, k)) == _rows(whole[k.name]), k.name


def test_summary_is_maintained_across_refreshes(spark, scratch):
    src = data_dir("odd")
    dest = f"{scratch}/raw"
    state = f"{scratch}/state"
    _write_parts(spark, src, dest, 5, [4, 2], seed=6)
    events = refresh.refresh_silver(spark, refresh.raw_sources_under(spark, dest), state, max_files_per_trigger=1)
    first = refresh.refresh_summary(spark, state)
    assert _rows(first) == _rows(Layers(spark, dest).days)
    assert _rows(refresh.refresh_card_economy(spark, state)) == _rows(Layers(spark, dest).card_economy)
    assert _rows(refresh.refresh_chest_cards(spark, state)) == _rows(Layers(spark, dest).chest_cards)
    # Late parts, with corrected copies that move events between days, and a replay.
    _write_parts(spark, src, dest, 5, [0, 3, 1, 2], seed=7)
    events = refresh.refresh_silver(spark, refresh.raw_sources_under(spark, dest), state, max_files_per_trigger=2)
    second = refresh.refresh_summary(spark, state)
    assert _rows(second) == _rows(Layers(spark, src).days)
    again = refresh.refresh_summary(spark, state)
    assert _rows(again) == _rows(second)
    assert _rows(refresh.refresh_card_economy(spark, state)) == _rows(Layers(spark, src).card_economy)
    assert _rows(refresh.refresh_chest_cards(spark, state)) == _rows(Layers(spark, src).chest_cards)
    daily = refresh.stream_marts(spark, dest, state=state)
    assert _rows(daily) == _rows(Layers(spark, src).daily_revenue)


def test_corrections_move_events_between_days(spark, scratch):
    from tests.golden import corrections, golden_raw

    dest = f"{scratch}/raw"
    state = f"{scratch}/state"
    base, late = golden_raw(spark), corrections(spark)
    for k in KINDS:
        base[k.name].write.mode("append").parquet(f"{dest}/{k.raw_table}")
    events = refresh.refresh_silver(spark, refresh.raw_sources_under(spark, dest), state, compact_after=1)
    refresh.refresh_summary(spark, state)
    refresh.refresh_card_economy(spark, state)
    refresh.refresh_chest_cards(spark, state)
    assert all(snapshots(spark, state, k) for k in KINDS)
    for k in KINDS:
        late[k.name].write.mode("append").parquet(f"{dest}/{k.raw_table}")
    events = refresh.refresh_silver(spark, refresh.raw_sources_under(spark, dest), state)
    summary = refresh.refresh_summary(spark, state)
    whole = Layers(spark, dest)
    for k in KINDS:
        assert _rows(events[k.name]) == _rows(whole.events[k.name]), k.name
    assert _rows(summary) == _rows(whole.days)
    economy = refresh.refresh_card_economy(spark, state)
    assert _rows(economy) == _rows(whole.card_economy)
    assert _rows(refresh.refresh_chest_cards(spark, state)) == _rows(whole.chest_cards)
    daily = {r.activity_date.day: r for r in refresh.stream_marts(spark, dest, state=state).collect()}
    # g2 left day 2 for day 5, u1 left day 8 for day 1, c3 moved from p1 to p2.
    assert daily[2].dau == 1 and daily[5].dau == 1 and 8 not in daily
    assert _rows(spark.createDataFrame(list(daily.values()))) == _rows(whole.daily_revenue)
