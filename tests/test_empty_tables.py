"""Jobs over landing tables of which one or all have no rows yet."""

from __future__ import annotations

import pytest

from gamelake.functions.events import KINDS
from gamelake.operators import quality, rules
from gamelake.operators.silver import silver_events
from gamelake.plans import catalog, marts
from gamelake.plans.layers import Layers
from gamelake.streaming import refresh
from tests.golden import chest, golden_raw, ms, purchase, upgrade


def land(spark, folder, empty):
    """The hand-worked landing tables, with those in `empty` without rows."""
    for kind, df in zip(KINDS, (golden_raw(spark)[k.name] for k in KINDS)):
        (df.limit(0) if kind.name in empty else df).coalesce(1).write.parquet(f"{folder}/{kind.raw_table}")
    return folder


@pytest.mark.parametrize("empty", [["trades"], [k.name for k in KINDS]])
def test_tables_without_rows_are_written_and_streamed(spark, scratch, empty):
    root = land(spark, scratch, empty)
    assert marts.silver_player_trades(spark, root).count() == 0
    counts = {r.table_name: r.row_count for r in catalog.materialize_layers(spark, root).collect()}
    assert counts["silver_player_trades"] == 0
    assert counts["silver_gem_purchases"] == (4 if len(empty) == 1 else 0)
    batch = Layers(spark, root)
    for job, want in ((refresh.stream_marts, batch.daily_revenue), (refresh.stream_profiles, batch.profiles)):
        assert sorted(map(str, job(spark, root).collect())) == sorted(map(str, want.collect()))


def test_a_null_flag_is_no_first_purchase(spark):
    raw = golden_raw(spark)
    raw["purchases"] = spark.createDataFrame([purchase("g1", "p1", ms(1), 1.5, 10, None, offset=0)], raw["purchases"].schema)
    assert [r.first_time_buyers for r in Layers(spark, "", raw=raw).spending_distribution.collect()] == [0]


def test_a_level_beyond_64_bits_is_out_of_range(spark):
    raw = golden_raw(spark)
    row = upgrade("u1", "p1", ms(1), "A", "COMMON", 100, 0)
    content = row[0].replace('"previous_level": 3,', f'"previous_level": {10**20},')
    assert content != row[0]
    raw["upgrades"] = spark.createDataFrame([(content, row[1])], raw["upgrades"].schema)
    assert "range:previous_level" in str(quality.validate_events(raw).collect())


def test_a_missing_list_of_drops_breaks_no_rule_on_drops(spark):
    content, metadata = chest("c1", "p1", ms(1), [], 0)
    missing = content.replace('"cards_received": []', '"cards_received": null')
    assert missing != content
    raw = spark.createDataFrame([(missing, metadata)], golden_raw(spark)["chests"].schema)
    chests = silver_events(raw, next(k for k in KINDS if k.name == "chests"))
    types = spark.createDataFrame([("SILVER", 1, 9, 3)], "chest_type string, gold_min int, gold_max int, drops int")
    found = rules.audit_chests(chests, types).first()
    assert found.quantities_ok and found.legendary_ok
