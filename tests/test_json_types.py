"""Values of the wrong JSON type in landed events. All events are made up."""

from __future__ import annotations

import json

import pytest

from gamelake.functions.events import CHESTS, KINDS, PURCHASES
from gamelake.operators.silver import silver_events
from gamelake.plans import catalog
from gamelake.sources.tables import RAW_SCHEMA
from tests.golden import chest, golden_raw, ms, purchase


def changed(row, **values):
    return json.dumps(json.loads(row[0]) | values), row[1]


def rows(spark, kind, row):
    return silver_events(spark.createDataFrame([row], RAW_SCHEMA), kind).collect()


@pytest.mark.parametrize(
    "values", [{"player_id": 7}, {"promotion_id": {"a": 1}}, {"usd_price": "9.99"}, {"gem_amount": "5"}, {"platform": True}]
)
def test_a_wrong_type_fails(spark, values):
    with pytest.raises(Exception, match="wrong JSON type|CANNOT_PARSE_JSON_FIELD"):
        rows(spark, PURCHASES, changed(purchase("g1", "p1", ms(1), 1.5, 10, True), **values))


def test_a_wrong_type_in_a_drop_fails(spark):
    with pytest.raises(Exception, match="wrong JSON type|CANNOT_PARSE_JSON_FIELD"):
        rows(spark, CHESTS, chest("c1", "p1", ms(1), [(5, "COMMON", 1)]))


def test_nulls_and_whole_prices_are_read(spark):
    row = changed(purchase("g1", "p1", ms(1), 5, 10, None), player_id=None, session_id="7", extra={"player_id": 7})
    (got,) = rows(spark, PURCHASES, row)
    assert (got.player_id, got.session_id, str(got.usd_price), got.is_first_purchase) == (None, "7", "5.00", None)


def test_numbers_too_large_for_silver_are_quarantined(spark, scratch):
    raw = golden_raw(spark)
    extra = [
        changed(purchase("g8", "p1", ms(1), 1.5, 10, True, offset=8), gem_amount=3_000_000_000),
        purchase("g9", "p1", ms(1), 1.5, 10, True, offset=9),
    ]
    raw["purchases"] = raw["purchases"].unionByName(spark.createDataFrame(extra, RAW_SCHEMA))
    raw["chests"] = raw["chests"].unionByName(
        spark.createDataFrame([chest("c9", "p1", ms(1), [("A", "COMMON", "2")], 9)], RAW_SCHEMA)
    )
    for k in KINDS:
        raw[k.name].write.parquet(f"{scratch}/{k.raw_table}")
    got = {r.table_name: (r.valid_events, r.quarantined_events) for r in catalog.quarantine_invalid_events(spark, scratch).collect()}
    assert got["silver_gem_purchases"] == (5, 1)
    assert got["silver_chest_openings"] == (3, 1)
